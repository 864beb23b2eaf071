"""Date and time expressions. All operate on ``timestamp_ntz`` and ignore the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    get,
    hour,
    lit,
    month,
    substring,
    weekday,
    when,
    year,
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Spanish weekday labels used in the shop's reports, starting on Monday.
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)

_TIME_SHAPE = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SECONDS_PER_DAY = 86_400
_SATURDAY = 5


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other format or an invalid date.

    The regex check is needed because a plain cast also accepts date-only values, time zone suffixes and padding.
    """
    return when(text.rlike(_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def elapsed_seconds(end: Column, start: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def elapsed_days(end: Column, start: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down.

    Minus twelve hours gives -1 and two hours across midnight gives 0, unlike ``timestampdiff`` and ``datediff``.
    """
    return floor(elapsed_seconds(end, start) / _SECONDS_PER_DAY)


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``. Avoids ``date_format``, which converts through the session time zone."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def weekday_name(timestamp: Column, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Return the timestamp's weekday label from ``names``, which lists seven labels starting on Monday."""
    return get(lit(list(names)), weekday(timestamp))


def weekend_flag(timestamp: Column) -> Column:
    """Return 1 for Saturday or Sunday and 0 otherwise, including for a null timestamp."""
    return when(weekday(timestamp) >= _SATURDAY, 1).otherwise(0)


def date_parts(timestamp: Column, prefix: str) -> dict[str, Column]:
    """Extract year, month, day, weekday (Monday is 0) and hour, keyed by ``<prefix>_<part>`` for ``withColumns``."""
    return {
        f"{prefix}_year": year(timestamp),
        f"{prefix}_month": month(timestamp),
        f"{prefix}_day": dayofmonth(timestamp),
        f"{prefix}_weekday": weekday(timestamp),
        f"{prefix}_hour": hour(timestamp),
    }
