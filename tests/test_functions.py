"""Test timestamp and rounding helpers on cases where they differ from the Spark built-ins."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from cartlens.functions.numbers import percent, round_half_even
from cartlens.functions.times import (
    date_parts,
    elapsed_days,
    parse_time,
    weekday_name,
    weekend_flag,
    year_month,
)
from cartlens.sources.local import local_table
from tests.checks import settings
from tests.shop import INVALID_TIMESTAMPS


def evaluate_expression(spark, expression, rows, ddl):
    return [
        row[0] for row in local_table(spark, rows, ddl).select(expression).collect()
    ]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    rows = [(text,) for text in [*INVALID_TIMESTAMPS, None, "2020-02-29 23:59:59"]]
    *invalid_results, leap_day = evaluate_expression(
        spark, parse_time(col("text")), rows, "text string"
    )
    assert set(invalid_results) == {None}
    assert leap_day == datetime(2020, 2, 29, 23, 59, 59)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_elapsed_days_floors_24_hour_periods_in_any_time_zone(spark, zone):
    cases = {
        ("2021-01-01 23:00:00", "2021-01-02 01:00:00"): 0,
        ("2021-01-01 12:00:00", "2021-01-01 00:00:00"): -1,
        ("2021-01-01 12:00:00", "2021-01-02 11:59:59"): 0,
        ("2021-01-02 12:00:00", "2021-01-01 12:00:00"): -1,
        ("2018-11-04 00:30:00", "2018-11-05 00:30:00"): 1,
        ("0001-01-01 00:00:00", "9999-12-31 23:59:59"): 3_652_058,
        ("2021-01-01 12:00:00", None): None,
    }
    days = elapsed_days(parse_time(col("finish")), parse_time(col("start")))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, days, cases, "start string, finish string"
        ) == list(cases.values())


def test_elapsed_days_floors_negative_subsecond_interval_to_minus_one(spark):
    rows = [(datetime(2021, 1, 1, 0, 0, 0, 500_000), datetime(2021, 1, 1))]
    days = elapsed_days(col("finish"), col("start"))
    assert evaluate_expression(
        spark, days, rows, "start timestamp_ntz, finish timestamp_ntz"
    ) == [-1]


def test_calendar_fields_for_date_skipped_by_session_time_zone(spark):
    ts = parse_time(col("text"))
    fields = struct(
        *date_parts(ts, "at").values(),
        year_month(ts),
        weekday_name(ts),
        weekend_flag(ts),
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        actual = evaluate_expression(
            spark, fields, [("1994-12-31 12:00:00",), (None,)], "text string"
        )
    assert list(map(tuple, actual)) == [
        (1994, 12, 31, 5, 12, "1994-12", "Sábado", 1),
        (*[None] * 7, 0),
    ]


def test_rounding_matches_numpy(spark):
    numbers = [0.125, 0.135, 1.015, -0.125, 2.675, 99.995]
    actual = evaluate_expression(
        spark,
        round_half_even(col("x"), 2),
        [(number,) for number in numbers],
        "x double",
    )
    assert actual == np.round(numbers, 2).tolist()


def test_percent_preserves_sign_and_is_null_for_zero_or_null_denominator(spark):
    rows = [(1, 800), (1, -3), (5, 0), (5, None)]
    assert evaluate_expression(
        spark, percent(col("a"), col("b")), rows, "a int, b int"
    ) == [0.12, -33.33, None, None]
