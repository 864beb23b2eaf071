"""Cleaning rules for the shop tables, and an audit of the changes they make.

The rules skip missing columns and pass unknown columns through unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from cartlens.operators.cleaning import (
    dedup_by_key,
    dedup_rows,
    fill_constant,
    fill_median,
)
from cartlens.operators.columns import project
from cartlens.operators.order_statistics import column_medians
from cartlens.operators.quality import duplicate_report
from cartlens.plans.sales import translate_categories
from cartlens.sources.catalog import Tables
from cartlens.sources.local import local_table
from cartlens.sources.schemas import (
    CATEGORY,
    ENGLISH_CATEGORY,
    PRODUCT_MEASURES,
    SOURCE_ROW,
)
from cartlens.sources.storage import materialize

UNKNOWN_CATEGORY = "Unknown"

# Tables deduplicated by entity key. All other tables are deduplicated on the full row.
ENTITY_KEYS = {
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
}

_AUDIT_DDL = "table_name string, action string, column_name string, affected_rows bigint, fill_number double, fill_text string"


def deduplicate_table(df: DataFrame, table_name: str) -> DataFrame:
    """Keep the first row per customer, seller or product. For any other table, drop duplicate rows."""
    if SOURCE_ROW not in df.columns and _entity_key(df, table_name) is None:
        return dedup_rows(df)
    return _first_row_per_key(df, _dedup_columns(df, table_name))


def with_english_category(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add each product's English category from the first matching translation, defaulting to 'Unknown'."""
    translated = translate_categories(
        products.drop(ENGLISH_CATEGORY), _first_row_per_key(translations, [CATEGORY])
    )
    return fill_constant(translated, [ENGLISH_CATEGORY], UNKNOWN_CATEGORY)


def clean_products(products: DataFrame, translations: DataFrame | None) -> DataFrame:
    """Deduplicate products, translate their categories if possible, and fill nulls.

    Null measures are imputed with the column median, and null categories are set to 'Unknown'.
    """
    imputed = fill_median(
        _materialize_unique_products(products, translations), PRODUCT_MEASURES
    )
    return fill_constant(imputed, [CATEGORY, ENGLISH_CATEGORY], UNKNOWN_CATEGORY)


def clean_tables(tables: Tables) -> dict[str, DataFrame]:
    """Clean every table. The translations are joined into the products rather than returned separately."""
    translations = tables.get("category_translation")
    return {
        name: (
            clean_products(df, translations)
            if name == "products"
            else deduplicate_table(df, name)
        )
        for name, df in tables.items()
        if name != "category_translation"
    }


def cleaning_audit(tables: Tables) -> DataFrame:
    """Report counts of removed duplicates, untranslated products and filled nulls, with the fill values used."""
    dedup_keys = {
        name: project(df, keep=_dedup_columns(df, name)) for name, df in tables.items()
    }
    audit = duplicate_report(dedup_keys).select(
        "table_name",
        lit("duplicates_removed").alias("action"),
        lit("*").alias("column_name"),
        col("duplicate_rows").alias("affected_rows"),
    )
    changes = (
        _audit_product_changes(tables["products"], tables.get("category_translation"))
        if "products" in tables
        else []
    )
    audit = audit.unionByName(
        local_table(audit.sparkSession, changes, _AUDIT_DDL), allowMissingColumns=True
    )
    return audit.filter((col("affected_rows") > 0) | (col("action") == "untranslated"))


def _audit_product_changes(
    products: DataFrame, translations: DataFrame | None
) -> list[tuple]:
    deduped = _materialize_unique_products(products, translations)
    measures = [name for name in PRODUCT_MEASURES if name in deduped.columns]
    medians = column_medians(deduped, measures)
    changes = [
        ("nulls_filled", name, isnull(name), medians.get(name), None)
        for name in measures
    ]
    if CATEGORY in deduped.columns:
        changes.append(
            ("nulls_filled", CATEGORY, isnull(CATEGORY), None, UNKNOWN_CATEGORY)
        )
    if ENGLISH_CATEGORY in deduped.columns:
        is_untranslated = col(ENGLISH_CATEGORY) == UNKNOWN_CATEGORY
        changes.append(
            ("untranslated", ENGLISH_CATEGORY, is_untranslated, None, UNKNOWN_CATEGORY)
        )
    if not changes:
        return []
    counts = deduped.agg(
        *(count_if(condition) for _, _, condition, _, _ in changes)
    ).first()
    return [
        ("products", action, column, count, fill_number, fill_text)
        for (action, column, _, fill_number, fill_text), count in zip(changes, counts)
    ]


def _materialize_unique_products(
    products: DataFrame, translations: DataFrame | None
) -> DataFrame:
    """Keep the first row per product and translate its category if possible.

    The result is materialized because computing its medians takes multiple passes.
    """
    deduped = deduplicate_table(products, "products")
    can_translate = translations is not None and {CATEGORY, ENGLISH_CATEGORY} <= set(
        translations.columns
    )
    return materialize(
        with_english_category(deduped, translations)
        if can_translate and CATEGORY in deduped.columns
        else deduped
    )


def _entity_key(df: DataFrame, table_name: str) -> str | None:
    key = ENTITY_KEYS.get(table_name)
    return key if key in df.columns else None


def _dedup_columns(df: DataFrame, table_name: str) -> list[str]:
    """Return the columns used to identify duplicate rows."""
    key = _entity_key(df, table_name)
    return [key] if key else [column for column in df.columns if column != SOURCE_ROW]


def _first_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key. Without ``source_row``, order by all columns so the result is deterministic."""
    return dedup_by_key(
        df, keys, SOURCE_ROW if SOURCE_ROW in df.columns else struct("*")
    )
