"""Random splits with exact sizes that do not depend on partitioning or storage order.

Rows are ordered by a seeded 64-bit hash of their key, which must be unique. Only the hashes at the split boundaries are
looked up; each row is then assigned by comparing its hash with these constants, without a sort or a shuffle.
"""

import math
from collections.abc import Callable, Hashable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from cartlens.functions.names import quoted_col
from cartlens.operators.order_statistics import OrderStatistics

SEED = 42
TEST_SHARE = 0.2

_ClassSizes = dict[Hashable, int]
_PartSizes = dict[Hashable, list[int]]


def holdout_split(
    df: DataFrame,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    name: str = "split",
) -> DataFrame:
    """Add a column that is 'test' for exactly ``ceil(n * test_share)`` random rows and 'train' for the rest."""
    return stratified_split(df, key, None, test_share, seed, name)


def stratified_split(
    df: DataFrame,
    key: str,
    label: str | None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    name: str = "split",
) -> DataFrame:
    """Split like :func:`holdout_split`, but allocate test rows proportionally to each class of ``label``.

    Test rows left over after rounding down are allocated by the largest remainder method.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie strictly between 0 and 1: {test_share}")

    def compute_split_sizes(class_sizes: _ClassSizes) -> _PartSizes:
        total = sum(class_sizes.values())
        test_count = math.ceil(total * Fraction(test_share).limit_denominator())
        quotas = {
            value: test_count * size // total for value, size in class_sizes.items()
        }
        by_remainder = sorted(
            class_sizes,
            key=lambda value: test_count * class_sizes[value] % total,
            reverse=True,
        )
        for value in by_remainder[: test_count - sum(quotas.values())]:
            quotas[value] += 1
        return {
            value: [quota, class_sizes[value] - quota]
            for value, quota in quotas.items()
        }

    split_index = _assign_parts(
        df, _shuffle_order(key, seed, name), label, compute_split_sizes
    )
    return df.withColumn(name, when(split_index == 0, "test").otherwise("train"))


def assign_folds(
    df: DataFrame,
    key: str,
    folds: int,
    label: str | None = None,
    seed: int = SEED,
    name: str = "fold",
) -> DataFrame:
    """Add a column with a random zero-based fold index. The first ``n mod folds`` folds get one extra row.

    With a ``label``, the folds are stratified: their sizes also differ by at most one row within each class.
    """
    if folds < 2:
        raise ValueError(f"at least two folds are needed: {folds}")

    def compute_fold_sizes(class_sizes: _ClassSizes) -> _PartSizes:
        # Allocate round-robin: each class starts at the fold after the one where the previous class ended.
        offsets = accumulate(class_sizes.values(), initial=0)
        return {
            value: [
                size // folds + ((fold - offset) % folds < size % folds)
                for fold in range(folds)
            ]
            for (value, size), offset in zip(class_sizes.items(), offsets)
        }

    return df.withColumn(
        name,
        _assign_parts(df, _shuffle_order(key, seed, name), label, compute_fold_sizes),
    )


def get_train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame that has a ``split`` column."""
    return split_df.filter(col("split") == "train"), split_df.filter(
        col("split") == "test"
    )


def _shuffle_order(key: str, seed: int, name: str) -> Column:
    """Return a seeded hash of the key. ``name`` is hashed too, so differently named splits are independent."""
    return xxhash64(lit(f"{name}:{seed}"), quoted_col(key))


def _assign_parts(
    df: DataFrame,
    sort_key: Column,
    label: str | None,
    compute_sizes: Callable[[_ClassSizes], _PartSizes],
) -> Column:
    """Return each row's split index, dividing every class into ``sort_key`` ranges of the computed sizes."""
    row_class = lit(0) if label is None else quoted_col(label)
    hash_stats = OrderStatistics(
        df.select(row_class.alias("series"), sort_key.alias("value"))
    )
    class_sizes = {
        value: hash_stats.counts[value] for value in sorted(hash_stats.counts, key=str)
    }
    boundary_ranks = {
        value: [rank for rank in accumulate(sizes) if rank < class_sizes[value]]
        for value, sizes in compute_sizes(class_sizes).items()
    }
    split_index = lit(0)
    for value, boundaries in hash_stats.at_ranks(boundary_ranks).items():
        class_split_index = sum(
            ((sort_key >= boundary).cast("int") for boundary in boundaries), lit(0)
        )
        split_index = when(row_class.eqNullSafe(value), class_split_index).otherwise(
            split_index
        )
    return split_index
