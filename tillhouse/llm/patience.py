"""Patience diff: align two sequences using items that occur exactly once in each as anchors."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

type Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching items, increasing in both sequences.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    items unique to one position on each side provides anchors, and the gaps are aligned likewise.
    """
    matches: list[Pair] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        if not (left_range and right_range):
            continue
        left_index, right_index = _index_unique_items(
            left, left_range
        ), _index_unique_items(right, right_range)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_index[item])
                for item, pos in left_index.items()
                if item in right_index
            ]
        )
        if anchors:
            matches += anchors
            starts = [(left_range.start - 1, right_range.start - 1), *anchors]
            for (i, j), (next_i, next_j) in zip(
                starts, [*anchors, (left_range.stop, right_range.stop)]
            ):
                gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return sorted(matches)


def _index_unique_items(
    items: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    index: dict[Hashable, int | None] = {}
    for pos in positions:
        index[items[pos]] = None if items[pos] in index else pos
    return {item: pos for item, pos in index.items() if pos is not None}


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        if pile:
            predecessors[pair] = pile_tops[pile - 1]
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and subsequence[-1] in predecessors:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
