"""Schemas and column names of the shop tables after loading."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()

SOURCE_ROW = "source_row"
"""A row's position in its source file. Used as an ordering tiebreaker; not business data."""

PURCHASE_TIMESTAMP = "order_purchase_timestamp"
DELIVERY_DATE = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"
REVIEW_DATE = "review_creation_date"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"

# Numeric product columns. The misspelling "lenght" matches the source exports.
PRODUCT_SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    *PRODUCT_SIZES,
)


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SHOP_SCHEMAS = {
    "shop_orders": _schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TIME,
        order_approved_at=_TIME,
        order_delivered_carrier_date=_TIME,
        order_delivered_customer_date=_TIME,
        order_estimated_delivery_date=_TIME,
    ),
    "order_items": _schema(
        order_id=_TEXT,
        order_item_id=_BIGINT,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TEXT,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "order_reviews": _schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_BIGINT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TIME,
        review_answer_timestamp=_TIME,
    ),
    "order_payments": _schema(
        order_id=_TEXT,
        payment_sequential=_BIGINT,
        payment_type=_TEXT,
        payment_installments=_BIGINT,
        payment_value=_DOUBLE,
    ),
    "products": _schema(
        source_row=_BIGINT,
        product_id=_TEXT,
        product_category_name=_TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, _DOUBLE),
    ),
    "customers": _schema(
        source_row=_BIGINT,
        customer_id=_TEXT,
        customer_zip_code_prefix=_BIGINT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "sellers": _schema(
        source_row=_BIGINT,
        seller_id=_TEXT,
        seller_zip_code_prefix=_BIGINT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=_BIGINT,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "category_translation": _schema(
        source_row=_BIGINT,
        product_category_name=_TEXT,
        product_category_name_english=_TEXT,
    ),
}
SHOP_TABLES = tuple(SHOP_SCHEMAS)

ORDER_FEATURES_SCHEMA = _schema(
    order_id=_TEXT,
    delivery_time=_BIGINT,
    estimated_delivery_time=_BIGINT,
    delivery_diff=_BIGINT,
    review_score=_DOUBLE,
    review_delay=_DOUBLE,
    price=_DOUBLE,
    freight_value=_DOUBLE,
    **dict.fromkeys(PRODUCT_SIZES, _DOUBLE),
    items_count=_BIGINT,
)


def raw_schema(name: str) -> StructType:
    """Return the raw input schema of the export archive or a shop table, with timestamps as strings."""
    if name == "export_files":
        return _schema(file_path=_TEXT, file_text=_TEXT)
    return _schema(
        **{
            field.name: _TEXT if field.dataType == _TIME else field.dataType
            for field in SHOP_SCHEMAS[name]
        }
    )
