"""Exploration job: report on data quality, statistics, business patterns and correlations in the raw tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlens.concurrency import computed_once, map_concurrently
from cartlens.operators import frequencies, numeric_profile, quality
from cartlens.operators.columns import get_columns_by_type
from cartlens.operators.correlation import correlation_matrix, rank_correlations
from cartlens.operators.stacking import CountedTables
from cartlens.plans import calendar, delivery, sales, satisfaction
from cartlens.sources.catalog import (
    CsvOptions,
    Tables,
    business_columns,
    discover_tables,
    find_missing_inputs,
)
from cartlens.sources.csv_files import truncate_csv_if_exists, write_report
from cartlens.sources.local import local_table
from cartlens.sources.schemas import (
    CATEGORY,
    DELIVERY_DATE,
    ENGLISH_CATEGORY,
    PRODUCT_MEASURES,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIMESTAMP,
    REVIEW_DATE,
    SHOP_TABLES,
    SOURCE_ROW,
)
from cartlens.sources.storage import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)

log = logging.getLogger(__name__)

# Higher than the default parallelism, because some reports just block on a shared result.
_MAX_CONCURRENT_REPORTS = 12
_FREQUENTLY_READ_TABLES = ("shop_orders", "order_items")

_Inputs = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class _Report:
    """A report definition. ``needs`` maps tables to required columns; ``build`` takes the tables in that order."""

    name: str
    build: Callable[..., DataFrame]
    needs: Mapping[str, Sequence[str]] = field(default_factory=dict)


_PURCHASE_COLUMNS = {"shop_orders": [PURCHASE_TIMESTAMP]}
_DELIVERY_COLUMNS = {
    "shop_orders": [PURCHASE_TIMESTAMP, DELIVERY_DATE, ESTIMATED_DELIVERY_DATE]
}
_SERVICE_COLUMNS = {
    "shop_orders": [
        "order_id",
        PURCHASE_TIMESTAMP,
        DELIVERY_DATE,
        ESTIMATED_DELIVERY_DATE,
    ],
    "order_reviews": ["order_id", "review_score"],
    "order_items": ["order_id", "order_item_id", "price", "freight_value"],
}
_BUSINESS_REPORTS = (
    _Report(
        "review_score_counts",
        satisfaction.review_score_counts,
        {"order_reviews": ["review_score"]},
    ),
    _Report(
        "review_lag_by_score",
        satisfaction.review_lag_by_score,
        {
            "shop_orders": ["order_id", PURCHASE_TIMESTAMP],
            "order_reviews": ["order_id", "review_score", REVIEW_DATE],
        },
    ),
    _Report(
        "price_by_category",
        sales.price_by_category,
        {
            "order_items": ["product_id", "price"],
            "products": ["product_id", CATEGORY],
            "category_translation": [CATEGORY, ENGLISH_CATEGORY],
        },
    ),
    _Report(
        "price_distribution",
        sales.price_distribution,
        {"order_items": ["product_id", "price"], "products": ["product_id"]},
    ),
    _Report(
        "customers_and_sellers_by_state",
        sales.customers_and_sellers_by_state,
        {"customers": ["customer_state"], "sellers": ["seller_state"]},
    ),
    _Report(
        "delivery_time_distribution",
        delivery.delivery_time_distribution,
        _DELIVERY_COLUMNS,
    ),
    _Report("estimated_vs_actual", delivery.estimated_vs_actual, _DELIVERY_COLUMNS),
    _Report(
        "delivery_correlations",
        delivery.delivery_correlations,
        {
            "shop_orders": ["order_id", PURCHASE_TIMESTAMP, DELIVERY_DATE],
            "order_items": ["order_id", "price", "freight_value"],
        },
    ),
)


@releasing_intermediates()
def run_exploration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Publish every report on the raw tables as ``<report>.csv``, and each table's statistics as ``stats_<table>.csv``.

    Tables that fail to load are logged and excluded. If a required table or column is missing, the report is skipped
    and its output from any previous run is truncated.

    Returns:
        One row per report with its ``status`` ('written' or 'skipped') and ``row_count``.
    """
    output_dir = resolve_output_folder(
        spark, output_dir, "exploration", apart_from=input_dir
    )
    tables = discover_tables(spark, input_dir, SHOP_TABLES, csv)
    inputs = _prepare_report_inputs(tables)

    def publish_report(report: _Report) -> tuple[str, str, int | None]:
        if missing := find_missing_inputs(tables, report.needs):
            log.warning("skipping %s, which needs %s", report.name, ", ".join(missing))
            truncate_csv_if_exists(spark, f"{output_dir}/{report.name}.csv")
            return report.name, "skipped", None
        report_df = report.build(*(inputs[name]() for name in report.needs))
        return (
            report.name,
            "written",
            write_report(report_df, f"{output_dir}/{report.name}.csv"),
        )

    reports = [
        *_build_profile_reports(tables, output_dir),
        *_build_service_reports(inputs),
        *_build_product_reports(tables),
    ]
    reports += [*_BUSINESS_REPORTS, *_build_calendar_reports(inputs)]
    summary = map_concurrently(spark, publish_report, reports, _MAX_CONCURRENT_REPORTS)
    return local_table(spark, summary, "report string, status string, row_count bigint")


def _prepare_report_inputs(tables: Tables) -> _Inputs:
    """Return a lazy loader per table. Frequently read tables are column-pruned and materialized to avoid reparsing."""

    def prepare_table(name: str) -> DataFrame:
        if name not in _FREQUENTLY_READ_TABLES:
            return tables[name]
        required_columns = {*_SERVICE_COLUMNS[name]}.union(
            *(report.needs.get(name, ()) for report in _BUSINESS_REPORTS)
        )
        columns = [
            column for column in tables[name].columns if column in required_columns
        ]
        return materialize(tables[name].select(*columns))

    return {name: computed_once(partial(prepare_table, name)) for name in tables}


def _build_calendar_reports(inputs: _Inputs) -> list[_Report]:
    """Build the calendar reports, which share a single aggregation of purchase counts."""
    get_counts = computed_once(
        lambda: materialize(calendar.purchase_counts(inputs["shop_orders"]()))
    )
    return [
        _Report(
            "orders_by_month",
            lambda _: calendar.orders_by_month(get_counts()),
            _PURCHASE_COLUMNS,
        ),
        _Report(
            "orders_by_weekday",
            lambda _: calendar.orders_by_weekday(get_counts()),
            _PURCHASE_COLUMNS,
        ),
        _Report(
            "orders_by_hour",
            lambda _: calendar.orders_by_hour(get_counts()),
            _PURCHASE_COLUMNS,
        ),
    ]


def _build_profile_reports(tables: Tables, output_dir: str) -> list[_Report]:
    """Build the profiling reports for all loaded tables. Column-level reports share a single scan."""
    business_tables = business_columns(tables)
    get_counted_tables = computed_once(lambda: CountedTables(business_tables))
    get_profile = computed_once(
        lambda: numeric_profile.NumericProfile(get_counted_tables())
    )
    return [
        _Report("quality_report", lambda: quality.quality_report(get_counted_tables())),
        _Report("duplicate_report", lambda: quality.duplicate_report(business_tables)),
        _Report("missing_matrix", lambda: quality.missing_matrix(tables, SOURCE_ROW)),
        _Report("outlier_report", lambda: get_profile().outliers()),
        _Report(
            "describe_numeric",
            lambda: _write_per_table_stats(
                get_profile().describe(), business_tables, output_dir
            ),
        ),
        _Report("auto_histograms", lambda: get_profile().histograms()),
        _Report(
            "density_curves",
            lambda: numeric_profile.compute_density_curves(get_counted_tables()),
        ),
        _Report("top_values", lambda: frequencies.get_top_values(get_counted_tables())),
    ]


def _build_service_reports(inputs: _Inputs) -> list[_Report]:
    """Build the service reports, which share a single join of orders, reviews and items."""

    @computed_once
    def get_measures() -> DataFrame:
        return materialize(
            satisfaction.service_measures(
                *(inputs[name]() for name in _SERVICE_COLUMNS)
            )
        )

    return [
        _Report(
            "satisfaction_correlations",
            lambda *_: satisfaction.satisfaction_correlations(get_measures()),
            _SERVICE_COLUMNS,
        ),
        _Report(
            "delivery_delay_by_score",
            lambda *_: satisfaction.delivery_delay_by_score(get_measures()),
            _SERVICE_COLUMNS,
        ),
    ]


def _build_product_reports(tables: Tables) -> list[_Report]:
    """Build the product correlation reports. Any two numeric columns are sufficient."""
    numeric_columns = (
        get_columns_by_type(tables["products"].drop(SOURCE_ROW), "numeric")
        if "products" in tables
        else []
    )
    required_columns = {
        "products": numeric_columns if len(numeric_columns) > 1 else PRODUCT_MEASURES
    }
    get_matrix = computed_once(
        lambda: materialize(correlation_matrix(tables["products"], numeric_columns))
    )
    return [
        _Report("product_correlations", lambda _: get_matrix(), required_columns),
        _Report(
            "ranked_product_correlations",
            lambda _: rank_correlations(get_matrix()),
            required_columns,
        ),
    ]


def _write_per_table_stats(
    stats_df: DataFrame, tables: Tables, output_dir: str
) -> DataFrame:
    """Write one statistics report per table and return the combined statistics, materialized to avoid recomputation."""
    materialized_df = materialize(stats_df)

    def write_table_stats(name: str) -> None:
        path = f"{output_dir}/stats_{name}.csv"
        if name in tables and get_columns_by_type(tables[name], "numeric"):
            write_report(
                materialized_df.filter(col("table_name") == name).drop("table_name"),
                path,
            )
        else:
            truncate_csv_if_exists(materialized_df.sparkSession, path)

    map_concurrently(materialized_df.sparkSession, write_table_stats, SHOP_TABLES)
    return materialized_df
