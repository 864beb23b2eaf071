"""Column expressions for CSV parsing: record and field splitting, null handling and type inference.

The dialect is comma-separated with LF or CRLF line endings. A field that starts with a double quote extends to its
closing quote and may contain commas, line breaks and escaped (doubled) quotes; a quote anywhere else is literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from cartlens.functions.times import parse_time

# Tokens that represent null in the exports, in addition to an empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "NaN")

# All quantifiers are possessive, so Java matches in linear time and constant stack space regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'
_BYTE_ORDER_MARK = "\ufeff"

_INTEGER = r"\A[+-]?\d++\z"
_BIGINT = r"\A[+-]?\d{1,18}\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Inferred types from narrowest to widest; each can hold the values of those before it.
_TYPES_BY_WIDTH = ("bigint", "double", "string")


def split_records(text: Column) -> Column:
    """Split a file's contents into an array of raw records, dropping the byte order mark and empty lines."""
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return regexp_extract_all(body, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    after_closing_quote = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(
        field.startswith('"'), concat(unescaped, after_closing_quote)
    ).otherwise(field)


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the record ends with an unterminated quoted field."""
    return record.rlike(_ENDS_INSIDE_QUOTES)


def null_if_missing(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return null if the field is empty or exactly matches a null token; otherwise return it unchanged."""
    return when(~field.isin("", *null_tokens), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, TimestampNTZType):
        return parse_time(field)
    if isinstance(data_type, IntegralType):
        return when(field.rlike(_INTEGER), field.try_cast(data_type))
    return field.try_cast(data_type)


def parse_field_strict(field: Column, data_type: DataType) -> Column:
    """Parse like :func:`parse_field`, but require numbers to match the patterns used by :func:`inferred_type`."""
    pattern = {"bigint": _BIGINT, "double": _DECIMAL}.get(data_type.simpleString())
    return (
        when(field.rlike(pattern), field.try_cast(data_type))
        if pattern
        else parse_field(field, data_type)
    )


def inferred_type(value: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits every value, or null if there are no rows.

    A null value rules out ``bigint``, so integer columns with nulls are inferred as ``double``.
    """
    type_index = (
        when(value.rlike(_BIGINT), 0)
        .when(value.isNull() | value.rlike(_DECIMAL), 1)
        .otherwise(2)
    )
    return get(lit(list(_TYPES_BY_WIDTH)), F.max(type_index))
