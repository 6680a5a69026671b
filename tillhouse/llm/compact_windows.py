"""Compact windows, which group the subsequences of a text by min-hash.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's token hashes, each node is the
minimum of the range spanned by its subtree, and so is the min-hash of every subsequence in that
range that contains it. For `n` tokens, only about `2n / t` nodes span at least `t` tokens, so a
few windows represent all of the quadratically many subsequences of at least that length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import RaggedArray

_POSITION_BITS = 32
_POSITION_MASK = np.uint64(2**_POSITION_BITS - 1)


class Windows(NamedTuple):
    """Compact windows, stored as positions in the flattened values of a batch.

    The token at `centre` has the minimum hash in `[left, right]`. If it repeats closely enough
    to remain the minimum, a single window covers all occurrences up to `last_centre`.
    """

    row: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    last_centre: np.ndarray
    right: np.ndarray

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first and last start position for subsequences of `length`."""
        first = np.maximum(self.left, self.centre - length + 1)
        return first, np.minimum(self.last_centre, self.right - length + 1)


def compact_windows(hashes: RaggedArray, min_length: int) -> Windows:
    """Find the nodes of each row's Cartesian tree that span at least `min_length` tokens.

    These are the sliding-window minima for that length. They include their own ancestors, so the
    top of the tree can be built from them alone. Hashes are compared by their high 32 bits.
    """
    positions = np.arange(len(hashes.values), dtype=np.uint64)
    minima = _sliding_minimum(hashes.values & ~_POSITION_MASK | positions, min_length)
    is_new_minimum = _find_run_starts(minima)
    is_new_minimum[hashes.bounds[:-1][hashes.sizes() >= min_length]] = True
    starts = np.flatnonzero(is_new_minimum)
    rows = np.searchsorted(hashes.bounds, starts, "right") - 1
    is_within_row = starts + min_length <= hashes.bounds[rows + 1]
    minima = minima[starts[is_within_row]]
    rows = rows[is_within_row]
    values = minima >> _POSITION_BITS
    centres = (minima & _POSITION_MASK).view(np.int64)

    is_run_start = _find_run_starts(values) | _find_run_starts(rows)
    first = centres[is_run_start]
    last = centres[np.roll(is_run_start, -1)]
    values = values[is_run_start]
    rows = rows[is_run_start]
    prev_smaller = _find_previous_smaller(values, rows)
    next_smaller = (
        len(values) - 1 - _find_previous_smaller(values[::-1], rows[::-1])[::-1]
    )
    left = np.maximum(np.append(last, -1)[prev_smaller] + 1, hashes.bounds[rows])
    right = (
        np.minimum(
            np.append(first, len(positions))[next_smaller], hashes.bounds[rows + 1]
        )
        - 1
    )
    return Windows(rows, left, first, last, right)


class MatchSpans(NamedTuple):
    """Ranges of match start positions in a text, with their shifts to the matching `source`."""

    row: np.ndarray
    source: np.ndarray
    first: np.ndarray
    last: np.ndarray
    least_shift: np.ndarray
    most_shift: np.ndarray


def merge_intervals(matches: MatchSpans, min_depth: int, tolerance: int) -> MatchSpans:
    """Merge matches into spans, keeping those where at least `min_depth` matches overlap.

    Windows from the same hash function have disjoint start ranges, so an overlap depth of `k`
    means that a subsequence shares `k` min-hashes with the source. Matches are merged if both
    their positions and their shifts are within `tolerance` of each other.
    """
    order = np.lexsort((matches.least_shift, matches.source, matches.row))
    row, source, first, last, shift, _ = (column[order] for column in matches)
    is_shift_gap = np.diff(shift, prepend=0) > tolerance
    # Offset each group into a disjoint range so that a single sweep handles all groups.
    group_offset = (
        np.cumsum(_find_run_starts(row) | _find_run_starts(source) | is_shift_gap)
        << _POSITION_BITS
    )
    order = np.argsort(group_offset + first)
    row = row[order]
    source = source[order]
    shift = shift[order]
    group_offset = group_offset[order]
    first = group_offset + first[order]
    last = group_offset + last[order]

    span_starts = np.flatnonzero(
        first > np.maximum.accumulate(np.append(0, last))[:-1] + tolerance
    )
    merged = MatchSpans(
        row[span_starts],
        source[span_starts],
        (first - group_offset)[span_starts],
        np.maximum.reduceat(last - group_offset, span_starts),
        np.minimum.reduceat(shift, span_starts),
        np.maximum.reduceat(shift, span_starts),
    )
    meets_min_depth = (
        np.maximum.reduceat(max_overlap_depth(first, last), span_starts) >= min_depth
    )
    return MatchSpans(*(column[meets_min_depth] for column in merged))


def max_overlap_depth(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the maximum overlap depth within each interval, counting the interval itself."""
    starts = np.sort(first)
    depths = np.arange(1, len(starts) + 1) - np.searchsorted(np.sort(last), starts)
    index_ranges = np.searchsorted(starts, first), np.searchsorted(
        starts, last, "right"
    )
    return np.maximum.reduceat(
        np.append(depths, 0), np.column_stack(index_ranges).ravel()
    )[::2]


def find_covered_ranges(
    first: np.ndarray, last: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of ranges covered by at least `min_depth` intervals."""
    starts, ends = np.sort(first), np.sort(last) + 1
    endpoints = np.sort(np.concatenate([starts, ends]))
    depths = np.searchsorted(starts, endpoints, "right") - np.searchsorted(
        ends, endpoints, "right"
    )
    transitions = endpoints[np.diff(depths >= min_depth, prepend=False)]
    return transitions[::2], transitions[1::2]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _find_previous_smaller(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Find the index of the previous smaller value in the same row, or -1, by pointer jumping."""
    unresolved = np.arange(len(values))
    prev_smaller = np.where(_find_run_starts(rows), -1, unresolved - 1)
    while len(unresolved):
        candidates = prev_smaller[unresolved]
        unresolved = unresolved[
            (candidates >= 0) & (values[candidates] >= values[unresolved])
        ]
        prev_smaller[unresolved] = prev_smaller[prev_smaller[unresolved]]
    return prev_smaller
