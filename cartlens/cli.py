"""Command-line interface with one subcommand per job. Cluster configuration comes from ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlens.jobs.cleaning import run_cleaning
from cartlens.jobs.delivery_models import tune_delivery_models
from cartlens.jobs.exploration import run_exploration
from cartlens.jobs.extended_features import model_feature_table, run_extended_features
from cartlens.jobs.feature_store import refresh_order_features
from cartlens.jobs.features import build_cleaned_order_features, build_order_features
from cartlens.jobs.forecast import run_delivery_forecast
from cartlens.jobs.risk import rank_unreviewed_orders
from cartlens.jobs.satisfaction_models import (
    tune_satisfaction_models,
    validate_satisfaction_models,
)
from cartlens.queries.exports import csv_load_report
from cartlens.sources.catalog import FILE_NAME_AFFIXES, CsvOptions
from cartlens.streaming.cleaning import stream_clean_reviews, stream_upsert_products
from cartlens.streaming.ingest import stream_ingest_exports
from cartlens.streaming.monitoring import stream_item_profile, stream_orders_by_month
from cartlens.streaming.review_lag import stream_review_lag
from cartlens.streaming.scoring import stream_delivery_scoring

_MAX_DISPLAY_ROWS = 30

_OPTIONS = {
    "--strip": {
        "nargs": "+",
        "metavar": "TEXT",
        "help": "further parts of CSV file names that are not table names",
    },
    "--single-line": {
        "action": "store_true",
        "help": "do not look for line breaks in CSV fields: there are none",
    },
    "--all-tables": {
        "dest": "names",
        "action": "store_const",
        "const": None,
        "help": "also clean unknown tables",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "reviews answered before this time belong to the first load",
    },
    "--target": {"help": "the column to predict"},
    "--exclude": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "columns not to learn from",
    },
    "--threshold": {
        "type": float,
        "help": "the least review score that counts as satisfied",
    },
    "--test-share": {"type": float, "help": "the share of rows to hold out"},
    "--folds": {"type": int, "help": "the number of validation folds"},
    "--seed": {"type": int, "help": "the seed of all random choices"},
    "--grids": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'grids by family, as in {"SVM": {"C": [1]}}',
    },
    "--grid": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'the grid of the network, as in {"alpha": [0.001]}',
    },
    "--files-per-batch": {"type": int, "help": "how many new files make one batch"},
}
_CSV_OPTIONS = ("--strip", "--single-line")
_SPLIT_OPTIONS = ("--test-share", "--seed")
_STREAM_OPTIONS = ("--files-per-batch",)
_TABLES = "the folder of shop tables"
_FEATURES = "the feature table that the features job wrote"
_ARCHIVE_HELP = "the folder that holds the export_files table"

_JOBS: dict[str, tuple[Callable[..., DataFrame], str, Sequence[str]]] = {
    "explore": (run_exploration, _TABLES, _CSV_OPTIONS),
    "clean": (run_cleaning, _TABLES, (*_CSV_OPTIONS, "--all-tables")),
    "load-exports": (csv_load_report, _ARCHIVE_HELP, ()),
    "features": (build_order_features, _TABLES, _CSV_OPTIONS),
    "cleaned-features": (build_cleaned_order_features, _TABLES, _CSV_OPTIONS),
    "refresh-features": (refresh_order_features, _TABLES, ("--cutoff",)),
    "forecast": (run_delivery_forecast, _TABLES, (*_CSV_OPTIONS, *_SPLIT_OPTIONS)),
    "extended-features": (run_extended_features, _TABLES, _CSV_OPTIONS),
    "model-features": (model_feature_table, _FEATURES, ()),
    "rank-risk": (
        rank_unreviewed_orders,
        _TABLES,
        (*_CSV_OPTIONS, "--threshold", *_SPLIT_OPTIONS),
    ),
    "tune-delivery": (
        tune_delivery_models,
        _FEATURES,
        ("--target", "--exclude", *_SPLIT_OPTIONS, "--grids"),
    ),
    "tune-satisfaction": (
        tune_satisfaction_models,
        _FEATURES,
        ("--threshold", *_SPLIT_OPTIONS, "--grids"),
    ),
    "validate-satisfaction": (
        validate_satisfaction_models,
        _FEATURES,
        ("--threshold", *_SPLIT_OPTIONS, "--folds", "--grid"),
    ),
    "stream-exports": (stream_ingest_exports, _ARCHIVE_HELP, _STREAM_OPTIONS),
    "stream-orders-by-month": (stream_orders_by_month, _TABLES, _STREAM_OPTIONS),
    "stream-item-profile": (stream_item_profile, _TABLES, _STREAM_OPTIONS),
    "stream-clean-reviews": (stream_clean_reviews, _TABLES, _STREAM_OPTIONS),
    "stream-products": (stream_upsert_products, _TABLES, _STREAM_OPTIONS),
    "stream-review-lag": (stream_review_lag, _TABLES, _STREAM_OPTIONS),
    "stream-forecasts": (stream_delivery_scoring, _TABLES, _STREAM_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result. The exit code is 1 if a cleaned table could not be written."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    input_path = options.pop("input")
    output_path = options.pop("output")
    if "strip" in options or "single_line" in options:
        affixes = (*FILE_NAME_AFFIXES, *options.pop("strip", ()))
        options["csv"] = CsvOptions(
            affixes, multi_line=not options.pop("single_line", False)
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("cartlens").getOrCreate()
    result_df = job(spark, input_path, output_path, **options)
    result_df.show(_MAX_DISPLAY_ROWS, truncate=80)
    return int(
        job is run_cleaning
        and not result_df.filter(col("status") == "failed").isEmpty()
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartlens", description="Analytics and order models for marketplace data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, input_help, options) in _JOBS.items():
        summary = job.__doc__.partition("\n")[0].replace("``", "")
        # Suppress unset options so that the job's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="the folder to publish to")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
