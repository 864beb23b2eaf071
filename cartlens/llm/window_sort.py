"""Radix digits for suffix sorting, and the radix sort passes that run within a single task.

A *window* is a suffix truncated to a fixed length. Its leading digit is its minimizer: the smallest hash of any byte
*n-gram* it contains. Equal windows share a leading digit, as do most adjacent windows, so a whole *run* of windows can
be shuffled as one row. The remaining digits are the window's own bytes, eight at a time.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cartlens.llm.arrays import run_start_mask

MAX_WINDOW = 1 << 15
# Small enough to fit in the CPU cache. Together with MAX_WINDOW, it keeps positions in a chunk within 16 bits.
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)
# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_DIGIT_BYTES = 8


class Runs(NamedTuple):
    """Runs of consecutive windows that share a leading digit.

    Attributes:
        texts: index of the text containing each run.
        starts: byte offset of the run's first window in the concatenated texts.
        counts: number of windows in the run.
        digits: leading digit of the run's windows.
        recurring: whether the digit's n-gram occurs more than once in the run. If not, its windows are all distinct.
    """

    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    digits: np.ndarray
    recurring: np.ndarray


def split_by_leading_digit(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Runs:
    """Group consecutive windows into runs by leading digit, excluding windows that cross a text boundary."""
    window_counts = np.diff(offsets) - window + 1
    boundaries = np.union1d(offsets, (offsets[:-1] + window_counts)[window_counts > 0])
    chunk_runs = [Runs(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))]
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[base : base + _WINDOWS_PER_CHUNK + window - 1]
        hashes = _sliding_reduce(
            chunk * np.uint64(_HASH_MULTIPLIER), ngram_size, _combine_hashes
        )
        indexed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            indexed_hashes,
            window - ngram_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        ] = True

        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(minimizers))
        digits = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
        text_indices = np.searchsorted(offsets, base + starts, side="right") - 1
        in_bounds = base + starts + window <= offsets[text_indices + 1]
        run_heads = np.flatnonzero(
            run_start_mask(digits)
            | run_start_mask(text_indices)
            | run_start_mask(in_bounds)
        )
        recurring = np.diff(run_heads, append=len(starts)) > 1
        runs = (
            text_indices[run_heads],
            base + starts[run_heads],
            np.add.reduceat(counts, run_heads),
            digits[run_heads],
            recurring,
        )
        chunk_runs.append(Runs(*(column[in_bounds[run_heads]] for column in runs)))
    return Runs(*map(np.concatenate, zip(*chunk_runs)))


def find_equal_windows(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, window: int
) -> np.ndarray:
    """Return the start offsets of duplicate windows. The input must already be grouped by leading digit.

    Each pass sorts every group by its next digit, splits the group where that digit changes, and drops singleton
    groups. After the last pass, the windows in each remaining group are byte-for-byte identical.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=(1,))
    starts, is_group_start = _drop_singleton_groups(starts, is_group_start)
    for depth in range(0, window, _DIGIT_BYTES):
        digits = digit_at[depth:][starts] >> np.uint64(
            8 * max(0, depth + _DIGIT_BYTES - window)
        )
        is_split = run_start_mask(digits) & ~is_group_start
        if not is_split.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[is_split]] = True
        indices_to_sort = np.flatnonzero(needs_sort[group_ids])
        order = indices_to_sort[
            np.lexsort((digits[indices_to_sort], group_ids[indices_to_sort]))
        ]
        starts[indices_to_sort], digits[indices_to_sort] = starts[order], digits[order]
        starts, is_group_start = _drop_singleton_groups(
            starts, is_group_start | run_start_mask(digits)
        )
    return starts


def _drop_singleton_groups(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    not_singleton = ~(is_group_start & np.roll(is_group_start, -1))
    return starts[not_singleton], is_group_start[not_singleton]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], step)
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    combined = left * np.uint64(pow(_HASH_MULTIPLIER, step, 1 << 64))
    combined += right
    return combined
