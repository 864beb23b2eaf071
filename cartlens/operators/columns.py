"""Column selection, renaming and casting."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from cartlens.functions.names import quoted_col, quoted
from cartlens.functions.numbers import nan_to_null
from cartlens.functions.times import parse_time

Kind = Literal["numeric", "text"]

_TYPE_OF_KIND = {"numeric": NumericType, "text": StringType}


def get_columns_by_type(df: DataFrame, kind: Kind) -> list[str]:
    """Return the names of the numeric or string columns. Dates, timestamps and booleans match neither kind."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPE_OF_KIND[kind])
    ]


def select_by_type(df: DataFrame, kind: Kind) -> DataFrame:
    """Select only the numeric or only the string columns."""
    return project(df, keep=get_columns_by_type(df, kind))


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the columns in ``keep`` (default: all) that are not in ``drop``, then apply ``rename``."""
    selected_cols = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.select(*map(quoted, selected_cols)).withColumnsRenamed(dict(rename or {}))


def coerce_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to ``timestamp_ntz``. Unparseable strings become null, and columns not in ``df`` are ignored."""
    string_cols = get_columns_by_type(df, "text")
    timestamp_exprs = {
        name: (
            parse_time(quoted_col(name))
            if name in string_cols
            else quoted_col(name).cast("timestamp_ntz")
        )
        for name in columns
        if name in df.columns
    }
    return df.withColumns(timestamp_exprs) if timestamp_exprs else df


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. The other operators assume NaN-free input."""
    float_exprs = {
        field.name: nan_to_null(quoted_col(field.name))
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    return df.withColumns(float_exprs) if float_exprs else df
