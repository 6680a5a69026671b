from itertools import pairwise, product

import numpy as np

from tillhouse.llm.alignment import find_aligned_spans
from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets
from tillhouse.llm.prefix_filter import can_match_passage

SHORTEST, SIMILARITY = 10, 0.8


def make_ragged(rows: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(np.concatenate(rows), sizes_to_offsets(list(map(len, rows))))


def make_mutated_copies(rng: np.random.Generator, count: int) -> list[np.ndarray]:
    """Return edited, truncated copies of a random sequence that may have repeated-token runs."""
    tokens = rng.integers(1, rng.choice([4, 30, 9999]), 40)
    tokens = np.repeat(tokens, rng.choice([1, 1, 1, rng.integers(1, 8)], 40))
    rows = []
    for _ in range(count):
        draws = rng.random(len(tokens))
        replacements = rng.integers(1, 99999, len(tokens))
        edited = np.where(draws < 0.07, replacements, tokens)[draws < 0.96]
        rows.append(edited[rng.integers(20) : rng.choice([0, 50, 999, 999])])
    return rows


def reference_alignment(query: list[int], source: list[int], shift: int) -> list[tuple]:
    def split_spans(matches: list[tuple[int, int]]) -> list[tuple]:
        if (
            len(matches) < SIMILARITY * SHORTEST
            or matches[-1][0] + 1 - matches[0][0] < SHORTEST
        ):
            return []
        query_pos, source_pos = zip(*matches)
        query_tokens = set(query[query_pos[0] : query_pos[-1] + 1])
        source_span = source[min(source_pos) : max(source_pos) + 1]
        gaps = [max(b[0] - a[0], abs(b[1] - a[1])) for a, b in pairwise(matches)]
        score = len(query_tokens & set(source_span)) / len(
            query_tokens | set(source_span)
        )
        max_gap = max(gaps)
        if (
            max_gap <= SHORTEST // 2
            and len(source_span) >= SIMILARITY * SHORTEST
            and score >= SIMILARITY
        ):
            return [(query_pos[0], query_pos[-1] + 1, score)]
        if max_gap == 1:
            return []
        splits = [idx + 1 for idx, gap in enumerate(gaps) if gap == max_gap]
        return split_spans(matches[: splits[len(splits) // 2]]) + split_spans(
            matches[splits[len(splits) // 2] :]
        )

    def find_nearest_match(query_idx: int) -> int:
        candidates = (
            idx for idx, token in enumerate(source) if token == query[query_idx]
        )
        return min(candidates, key=lambda idx: abs(idx - query_idx - shift))

    return split_spans(
        [
            (idx, find_nearest_match(idx))
            for idx, token in enumerate(query)
            if token in source
        ]
    )


def test_batched_alignment_matches_per_pair_reference(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.alignment._STEP_TOKENS", 300)
    rng, n_matches = np.random.default_rng(0), 0
    for _ in range(100):
        rows = make_mutated_copies(rng, 8)
        texts, sources = rows[:4], rows[4:]
        target_masks = [rng.random(len(tokens)) < 0.1 for tokens in texts]
        pairs = [
            (*pair, int(rng.integers(-60, 60))) for pair in product(range(4), repeat=2)
        ]
        expected = [
            (row, source, start, end, score)
            for row, source, shift in pairs
            for start, end, score in reference_alignment(
                list(texts[row]), list(sources[source]), shift
            )
            if target_masks[row][start:end].any()
        ]
        actual = find_aligned_spans(
            make_ragged(texts),
            make_ragged(sources),
            pairs,
            SHORTEST,
            SIMILARITY,
            np.concatenate(target_masks),
        )
        assert sorted(actual) == expected
        for row, source, *_ in expected:
            seen_mask = np.isin(texts[row], sources[source])
            assert can_match_passage(
                texts[row], seen_mask, target_masks[row], SHORTEST, SIMILARITY
            )
        n_matches += len(expected)
    assert n_matches > 100


def test_repeated_seen_tokens_do_not_outweigh_unseen_tokens():
    tokens = np.repeat([1, 2, 3, 4, 5, 6], [40, 1, 1, 1, 1, 40])
    seen_mask = np.isin(tokens, [1, 6])
    target_mask = np.ones(84, bool)
    assert not can_match_passage(tokens, seen_mask, target_mask, 46, 0.8)
    assert can_match_passage(np.arange(84), seen_mask, target_mask, 46, 0.8)
