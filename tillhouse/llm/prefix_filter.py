"""Prefix filtering for passages: select rare tokens so that any matching source contains one."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np


def select_prefix_positions(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    remaining: np.ndarray,
    min_length: int,
    threshold: float,
) -> np.ndarray:
    """Return prefix token positions; any source passage covering a `remaining` token contains one.

    `frequencies` gives each token's count, or 0 if no source has it. Tokens are selected rarest
    first, until the rest are too few or too sparse to form a passage even if one source had them all.
    """
    _, first_indices, inverse, counts = np.unique(tokens, True, True, True)
    is_unique = counts[inverse] == 1

    def filter_matchable(positions: np.ndarray) -> np.ndarray:
        is_missing = is_unique.copy()
        indices = np.arange(len(positions))
        is_missing[positions] = False
        gap_counts = np.cumsum(np.diff(positions, prepend=0) > min_length // 2)
        # A span has enough token overlap if the score does not decrease across it.
        penalty = threshold * np.cumsum(is_missing)[positions] + gap_counts * len(
            tokens
        )
        score = (1 - threshold) * indices - penalty
        suffix_max = np.maximum.accumulate(score[::-1]) + (1 - threshold)
        end = len(positions) - np.searchsorted(suffix_max, score - 1e-6)
        remaining_counts = np.cumulative_sum(remaining[positions], include_initial=True)
        is_feasible = (positions[end - 1] + 1 - positions >= min_length) & (
            end - indices >= threshold * min_length
        )
        is_feasible &= remaining_counts[end] > remaining_counts[indices]
        return positions[np.maximum.accumulate(np.where(is_feasible, end, 0)) > indices]

    positions = filter_matchable(np.flatnonzero(frequencies))
    positions = positions[np.lexsort((tokens[positions], frequencies[positions]))]
    prefix_length = bisect_left(
        range(len(positions)),
        True,
        key=lambda length: not len(filter_matchable(np.sort(positions[length:]))),
    )
    return first_indices[np.unique(inverse[positions[:prefix_length]])]


def can_match_passage(
    tokens: np.ndarray,
    is_seen: np.ndarray,
    remaining: np.ndarray,
    min_length: int,
    threshold: float,
) -> bool:
    """Check whether a source with every seen token could match a passage with a `remaining` token.

    Similarity counts distinct tokens, so many repeats of a common word cannot offset an unseen one.
    """
    n_tokens = len(tokens)
    order = np.argsort(tokens, kind="stable")
    is_repeat = tokens[order[:-1]] == tokens[order[1:]]
    previous = order[:-1][is_repeat]
    repeats = order[1:][is_repeat]
    is_nearby = is_seen[repeats] & (repeats - previous < min_length)
    weights = np.where(is_seen, 1 - threshold, -threshold)
    weights[repeats[is_nearby | ~is_seen[repeats]]] = 0
    score = np.cumulative_sum(weights, include_initial=True)
    # A nearby repeat still counts for a passage that starts after the token's previous occurrence.
    opened, closed = (
        np.bincount(positions[is_nearby] + 1, minlength=n_tokens + 1)
        for positions in (previous, repeats)
    )
    required_score = score - (1 - threshold) * np.cumsum(opened - closed)

    starts = np.flatnonzero(is_seen)
    remaining_positions = np.append(np.flatnonzero(remaining), n_tokens)
    min_ends = np.maximum(
        starts + min_length - 1,
        remaining_positions[np.searchsorted(remaining_positions, starts)],
    )
    suffix_max = np.maximum.accumulate(np.append(score[starts + 1], -np.inf)[::-1])[
        ::-1
    ]
    return bool(
        (
            suffix_max[np.searchsorted(starts, min_ends)]
            >= required_score[starts] - 1e-3
        ).any()
    )
