"""Quoting for column names that come from data and may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Escape and backtick-quote the name so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))
