"""Vectorised alignment of (text, source) pairs to find near-duplicate spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

_STEP_TOKENS = 1 << 18
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


class _TokenRows:
    """Rows of token IDs, with an index of the tokens that repeat within each row."""

    def __init__(self, kinds: RaggedArray):
        keys = np.sort(kinds.values << _POSITION_BITS | np.arange(len(kinds.values)))
        positions = keys & _POSITION_MASK
        repeat_idx = np.flatnonzero(np.diff(keys >> _POSITION_BITS) == 0) + 1
        row_ids = kinds.owners()
        repeat_idx = repeat_idx[
            row_ids[positions[repeat_idx]] == row_ids[positions[repeat_idx - 1]]
        ]
        self.kinds = kinds
        self.rows = list(kinds)
        self._keys = keys
        self.is_repeated = np.zeros(len(keys), bool)
        self.is_repeated[positions[repeat_idx]] = True
        self.repeats_before = sizes_to_offsets(self.is_repeated)
        self.is_repeated[positions[repeat_idx - 1]] = True

    def nearest(
        self, positions: np.ndarray, rows: np.ndarray, expected: np.ndarray
    ) -> np.ndarray:
        """For each token at `positions`, find the occurrence in its row nearest to `expected`."""
        token_keys = self.kinds.values[positions] << _POSITION_BITS
        start = token_keys + self.kinds.bounds[rows]
        end = token_keys + self.kinds.bounds[rows + 1]
        target = np.clip(start + expected, start, end - 1)
        idx = np.searchsorted(self._keys, target)
        before = self._keys.take(idx - 1, mode="clip")
        after = self._keys.take(idx, mode="clip")
        use_before = (after >= end) | (before >= start) & (
            target - before <= after - target
        )
        return np.where(use_before, before, after) & _POSITION_MASK


class _MatchRuns(NamedTuple):
    """Contiguous runs of matching tokens, with their text and source ranges and preceding gaps."""

    pair: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray
    gap: np.ndarray


def find_aligned_spans(
    texts: RaggedArray,
    sources: RaggedArray,
    pairs: Iterable[tuple[int, int, int]],
    min_length: int,
    min_similarity: float,
    token_mask: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield (text, source, start, end, similarity) for similar spans that overlap `token_mask`.

    Each pair holds a row index into `texts`, a row index into `sources` and a shift. A token that
    occurs more than once in the source is aligned to the occurrence nearest to its text position
    plus the shift. Pairs are processed in batches, so memory does not grow with their number.
    """
    encoded = pa.array(
        np.concatenate([texts.values, sources.values])
    ).dictionary_encode()
    token_ids = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(texts.values)]
    )
    text_tokens = _TokenRows(RaggedArray(token_ids[0], texts.bounds))
    source_tokens = _TokenRows(RaggedArray(token_ids[1], sources.bounds))
    mask_cumsum = (
        np.arange(len(texts.values) + 1)
        if token_mask is None
        else sizes_to_offsets(token_mask)
    )
    for batch, positions in _lookup_source_positions(
        text_tokens, source_tokens, pairs, len(encoded.dictionary)
    ):
        runs = _find_common_runs(text_tokens, source_tokens, batch, positions)
        spans = _split(
            text_tokens, source_tokens, runs, min_length, min_similarity, mask_cumsum
        )
        for pair, start, end, score in spans:
            row, source, _ = batch[pair].T
            columns = (
                row,
                source,
                start - texts.bounds[row],
                end - texts.bounds[row],
                score,
            )
            yield from zip(*(column.tolist() for column in columns))


def _lookup_source_positions(
    text_tokens: _TokenRows,
    source_tokens: _TokenRows,
    pairs: Iterable[tuple[int, int, int]],
    vocab_size: int,
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield batches of pairs with a source position for each text token, or -1 if unmatched."""
    source_positions = list(
        RaggedArray(
            np.arange(len(source_tokens.kinds.values)), source_tokens.kinds.bounds
        )
    )
    position_by_token = np.full(vocab_size, -1)
    pairs = iter(pairs)
    while True:
        batch, positions, offsets = [], [], [0]
        for row, source, shift in pairs:
            position_by_token[source_tokens.rows[source]] = source_positions[source]
            positions.append(position_by_token[text_tokens.rows[row]])
            position_by_token[source_tokens.rows[source]] = -1
            batch.append((row, source, shift))
            offsets.append(offsets[-1] + len(positions[-1]))
            if offsets[-1] >= _STEP_TOKENS:
                break
        if not batch:
            return
        yield np.array(batch), RaggedArray(np.concatenate(positions), np.array(offsets))


def _find_common_runs(
    text_tokens: _TokenRows,
    source_tokens: _TokenRows,
    pairs: np.ndarray,
    positions: RaggedArray,
) -> _MatchRuns:
    rows, sources, shifts = pairs.T
    text_pos = np.flatnonzero(positions.values >= 0)
    source_pos = positions.values[text_pos]
    offsets = np.searchsorted(text_pos, positions.bounds)

    ambiguous = np.flatnonzero(source_tokens.is_repeated[source_pos])
    pair = RaggedArray(ambiguous, np.searchsorted(ambiguous, offsets)).owners()
    expected = text_pos[ambiguous] - positions.bounds[pair] + shifts[pair]
    source_pos[ambiguous] = source_tokens.nearest(
        source_pos[ambiguous], sources[pair], expected
    )

    gaps = np.zeros(len(text_pos) + 1, np.int64)
    np.maximum(np.diff(text_pos), np.abs(np.diff(source_pos)), out=gaps[1:-1])
    is_boundary = gaps > 1
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1]
    pair = np.searchsorted(offsets, run_starts, "right") - 1
    start = (
        text_pos[run_starts]
        - positions.bounds[pair]
        + text_tokens.kinds.bounds[rows[pair]]
    )
    source_min = np.minimum.reduceat(source_pos, run_starts)
    source_max = np.maximum.reduceat(source_pos, run_starts)
    return _MatchRuns(
        pair,
        start,
        start + np.diff(boundaries),
        source_min,
        source_max + 1,
        gaps[run_starts],
    )


def _split(
    text_tokens: _TokenRows,
    source_tokens: _TokenRows,
    runs: _MatchRuns,
    min_length: int,
    min_similarity: float,
    mask_cumsum: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split each pair's runs at the largest gap until each span is similar enough or too small."""
    min_matches = min_similarity * min_length
    boundaries = np.flatnonzero(np.diff(runs.pair, prepend=-1, append=-1))
    low = boundaries[:-1]
    high = boundaries[1:]
    match_cumsum = sizes_to_offsets(runs.end - runs.start)
    while len(low):
        start, end = runs.start[low], runs.end[high - 1]
        match_count = match_cumsum[high] - match_cumsum[low]
        is_candidate = (
            (match_count >= min_matches)
            & (end - start >= min_length)
            & (mask_cumsum[end] > mask_cumsum[start])
        )
        low, high, start, end, match_count = np.array(
            [low, high, start, end, match_count]
        )[:, is_candidate]

        run_idx = concat_ranges(low, high - low)
        offsets = sizes_to_offsets(high - low)
        gaps = runs.gap[run_idx]
        group_starts = offsets[:-1]
        gaps[group_starts] = match_count > 1
        max_gap = np.maximum.reduceat(gaps, group_starts)
        source_start = np.minimum.reduceat(runs.source_start[run_idx], group_starts)
        source_end = np.maximum.reduceat(runs.source_end[run_idx], group_starts)

        # Counts give the exact Jaccard similarity if no token repeats, otherwise an upper bound.
        repeats = text_tokens.repeats_before[end] - text_tokens.repeats_before[start]
        repeats += (
            source_tokens.repeats_before[source_end]
            - source_tokens.repeats_before[source_start]
        )
        score = match_count / np.maximum(
            end - start + source_end - source_start - match_count - repeats, 1
        )
        is_match = (max_gap <= min_length // 2) & (
            source_end - source_start >= min_matches
        )
        for i in np.flatnonzero(
            is_match & (score >= min_similarity) & (repeats > 0)
        ).tolist():
            text_set = set(text_tokens.kinds.values[start[i] : end[i]].tolist())
            source_set = set(
                source_tokens.kinds.values[source_start[i] : source_end[i]].tolist()
            )
            intersection_size = len(text_set & source_set)
            score[i] = intersection_size / (
                len(text_set) + len(source_set) - intersection_size
            )
        is_match &= score >= min_similarity
        if is_match.any():
            yield runs.pair[low[is_match]], start[is_match], end[is_match], score[
                is_match
            ]

        split_candidates = RaggedArray(run_idx, offsets).where(
            gaps == np.repeat(max_gap, high - low)
        )
        should_split = ~is_match & (max_gap > 1)
        middle = split_candidates.values[
            split_candidates.bounds[:-1] + split_candidates.sizes() // 2
        ][should_split]
        low = np.append(low[should_split], middle)
        high = np.append(middle, high[should_split])
