"""Exact order statistics and quantiles for very large datasets.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here, each pass only counts values
in a bounded number of buckets, using map-side aggregation and a small shuffle. The bucket containing a target rank
is split repeatedly until the value at that rank is known. In practice, two or three passes suffice at any scale. The
input rows are never sorted or shuffled, and a heavily skewed value only produces a bucket with a large count.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnan,
    lit,
    log2,
    signum,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from cartlens.operators.stacking import ColumnStack, row_weight
from cartlens.sources.local import local_table

QUARTILES = (0.25, 0.5, 0.75)

_CELLS_PER_DOUBLING = 64
# Added to log2(|x|) to make it positive for every nonzero double; the smallest is 2 ** -1074.
_EXPONENT_OFFSET = 1100
# Sub-bucket budget per refinement pass, divided among the buckets being split. Each gets at least _MIN_SUB_BUCKETS.
_BUCKETS_PER_PASS = 1 << 17
_MIN_SUB_BUCKETS = 16


class Moments(NamedTuple):
    """The count, sum, sum of squared deviations from the mean, minimum and maximum of a set of values."""

    count: int
    total: float
    squares: float
    low: float
    high: float

    @classmethod
    def pooled(cls, partials: Iterable[Self]) -> Self:
        """Merge partial moments using the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
        partials = [partial for partial in partials if partial.count]
        count = sum(partial.count for partial in partials)
        total = math.fsum(partial.total for partial in partials)
        low = min(partial.low for partial in partials)
        high = max(partial.high for partial in partials)
        m2 = math.fsum(
            partial.squares + partial.count * (partial.mean - total / count) ** 2
            for partial in partials
        )
        return cls(count, total, m2 if low < high else 0.0, low, high)

    @property
    def mean(self) -> float:
        return float(self.low) if self.low == self.high else self.total / self.count


class _Bucket(NamedTuple):
    """A contiguous range of values in one sorted series."""

    series: Hashable
    magnitude: int
    first_rank: int
    rows: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.rows - 1 else None


class OrderStatistics:
    """Exact rank and quantile queries over a few numeric series, such as a table's columns or a label's classes.

    Construction takes one pass over ``source``, and each query usually takes one or two more. ``source`` must
    therefore be deterministic, and should be materialized first if it is expensive to compute.

    Args:
        source: input with ``series`` and ``value`` columns and an optional ``weight``, a positive frequency
            weight. Null and NaN values are skipped. Integers keep their full 64-bit precision.
            For a ``ColumnStack``, later passes read only the columns that have unresolved ranks.
        with_moments: whether to also compute ``moments`` in the first pass. Only valid for unweighted input.

    Attributes:
        counts: the number of values in each non-empty series.
        moments: the moments of each non-empty series, if ``with_moments`` is set.
    """

    def __init__(
        self, source: DataFrame | ColumnStack, *, with_moments: bool = False
    ) -> None:
        value = col("value")
        self._stack = source if isinstance(source, ColumnStack) else None
        source = self._stack.values if self._stack else source
        self._value_type = (
            "bigint"
            if isinstance(source.schema["value"].dataType, IntegralType)
            else "double"
        )
        self._series_type = source.schema["series"].dataType.simpleString()
        self._values = self._with_magnitudes(source)
        self._cells: dict[Hashable, list[_Bucket]] = defaultdict(list)
        self.counts: dict[Hashable, int] = {}
        aggs = (
            [F.sum(value.cast("double")), var_pop(value) * F.count("*")]
            if with_moments
            else []
        )
        bucket_moments = defaultdict(list)
        for series, magnitude, count, low, high, *sums in _aggregate_buckets(
            self._values, "series", "magnitude", *aggs
        ):
            first_rank = self.counts.get(series, 0)
            self._cells[series].append(
                _Bucket(series, magnitude, first_rank, count, low, high)
            )
            self.counts[series] = first_rank + count
            if with_moments:
                bucket_moments[series].append(Moments(count, *sums, low, high))
        self.moments = {
            series: Moments.pooled(partials)
            for series, partials in bucket_moments.items()
        }

    def at_ranks(
        self, ranks: Mapping[Hashable, Sequence[int]]
    ) -> dict[Hashable, list[float]]:
        """Return the values at the given zero-based ranks for each series."""
        buckets = {
            (series, rank): _find_bucket_by_rank(self._cells[series], rank)
            for series in ranks
            for rank in ranks[series]
        }
        while unresolved := {
            bucket
            for (_, rank), bucket in buckets.items()
            if bucket.value_at(rank) is None
        }:
            sub_buckets = self._split(list(unresolved))
            for (series, rank), bucket in buckets.items():
                if bucket in unresolved:
                    buckets[series, rank] = _find_bucket_by_rank(
                        sub_buckets[bucket], rank
                    )
        return {
            series: [buckets[series, rank].value_at(rank) for rank in ranks[series]]
            for series in ranks
        }

    def quantiles(self, probabilities: Sequence[float]) -> dict[Hashable, list[float]]:
        """Return the quantiles of each non-empty series, linearly interpolated at position ``p * (n - 1)``."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError(f"probabilities must lie between 0 and 1: {probabilities}")
        positions = {
            series: [p * (count - 1) for p in probabilities]
            for series, count in self.counts.items()
        }
        adjacent_values = self.at_ranks(
            {
                series: [
                    rank
                    for position in series_positions
                    for rank in (math.floor(position), math.ceil(position))
                ]
                for series, series_positions in positions.items()
            }
        )
        return {
            series: list(
                map(_interpolate, values[::2], values[1::2], positions[series])
            )
            for series, values in adjacent_values.items()
        }

    def _with_magnitudes(self, df: DataFrame) -> DataFrame:
        value = col("value")
        return df.filter(value.isNotNull() & ~isnan(value)).select(
            "series",
            value.cast(self._value_type).alias("value"),
            row_weight(df).alias("weight"),
            _log_bucket(value.cast("double")).alias("magnitude"),
        )

    def _split(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        """Split each bucket into equal-width sub-buckets, or by distinct value if it has few rows, in one pass.

        A bucket's minimum and maximum always fall into different sub-buckets.
        """
        parents_df = local_table(
            self._values.sparkSession,
            [
                (index, b.series, b.magnitude, b.rows, b.low, b.high)
                for index, b in enumerate(buckets)
            ],
            f"parent int, series {self._series_type}, magnitude bigint, size bigint, "
            f"start {self._value_type}, end {self._value_type}",
        )
        value = col("value")
        start = col("start")
        end = col("end")
        num_sub_buckets = max(_BUCKETS_PER_PASS // len(buckets), _MIN_SUB_BUCKETS)
        equal_width_index = floor((value - start) / (end - start) * num_sub_buckets)
        unresolved_series = {bucket.series for bucket in buckets}
        values_df = (
            self._with_magnitudes(self._stack.values_of(unresolved_series))
            if self._stack
            else self._values
        )
        in_range_df = (
            values_df.join(broadcast(parents_df), ["series", "magnitude"])
            .filter(value.between(start, end))
            .withColumn(
                "part",
                when(col("size") <= num_sub_buckets, value).otherwise(
                    equal_width_index
                ),
            )
        )
        sub_buckets = defaultdict(list)
        next_rank = [bucket.first_rank for bucket in buckets]
        for index, _, count, low, high in _aggregate_buckets(
            in_range_df, "parent", "part"
        ):
            parent = buckets[index]
            sub_buckets[parent].append(
                _Bucket(
                    parent.series, parent.magnitude, next_rank[index], count, low, high
                )
            )
            next_rank[index] += count
        return sub_buckets


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of the given numeric columns, omitting columns with no values."""
    if not columns:
        return {}
    quantiles = OrderStatistics(
        ColumnStack.of_columns(df, columns, "numeric")
    ).quantiles(probabilities)
    return {
        name: quantiles[series]
        for series, name in enumerate(columns)
        if series in quantiles
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact medians of the given numeric columns, omitting columns with no values."""
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def _log_bucket(value: Column) -> Column:
    """Return a non-decreasing log-scale bucket index. Buckets are about 1% wide, so the range need not be known."""
    scaled = (
        signum(value) * (log2(F.abs(value)) + _EXPONENT_OFFSET) * _CELLS_PER_DOUBLING
    )
    return coalesce(floor(scaled), lit(0))


def _aggregate_buckets(
    df: DataFrame, group_column: str, bucket_column: str, *extra_aggs: Column
) -> Iterable[tuple]:
    """Collect ``(group, bucket, rows, low, high, *extra_aggs)`` for each non-empty bucket, in ascending value order."""
    buckets_df = df.groupBy(group_column, bucket_column).agg(
        F.sum("weight").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *extra_aggs,
    )
    return zip(*buckets_df.toArrow().sort_by("low").to_pydict().values())


def _find_bucket_by_rank(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    index = bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    if index < 0 or rank >= buckets[index].first_rank + buckets[index].rows:
        raise IndexError(f"no value has rank {rank}")
    return buckets[index]


def _interpolate(below: float, above: float, position: float) -> float:
    return float(below) if below == above else below + (above - below) * (position % 1)
