"""SimHash fingerprints of sliding windows, and an index for exact Hamming radius search.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class BitVotes:
    """Prefix sums of per-bit SimHash votes; a window's votes are the difference of two sums.

    Each feature has three votes per bit. An `is_heavy` feature casts all three for its bit value
    and any other casts two, giving a 3:1 weighting. Counters are packed into 64-bit integers. They
    overflow into each other, but this cancels out for windows of up to `max_window_size` features.
    """

    def __init__(
        self, features: np.ndarray, is_heavy: np.ndarray, max_window_size: int
    ):
        self._counter = np.min_scalar_type(3 * max_window_size)
        third_vote = np.where(is_heavy, features, ~features)
        votes = 2 * np.unpackbits(features.view(np.uint8)) + np.unpackbits(
            third_vote.view(np.uint8)
        )
        lanes = (
            votes.astype(self._counter, copy=False)
            .view(np.uint64)
            .reshape(len(features), -1)
        )
        self._running = np.zeros((len(lanes) + 1, lanes.shape[1]), np.uint64)
        np.cumsum(lanes, axis=0, out=self._running[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the majority-vote fingerprint of every window of `window_size` features."""
        votes = (self._running[window_size:] - self._running[:-window_size]).view(
            self._counter
        )
        return np.packbits(votes.ravel() > 3 * window_size // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance `radius` of a query.

    Fingerprints are split into four blocks. A matching pair differs by at most `radius // 4` bits
    in at least one block, so each block is indexed under every value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = self.flips(radius)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), postings)
            )

    @staticmethod
    def flips(radius: int) -> np.ndarray:
        """Return the XOR masks that generate the index keys for a block."""
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        return values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of each matching pair; pairs may repeat."""
        pairs = []
        for block, (is_occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(block))
            keys = block[query_idx].astype(np.intp)
            starts = offsets.take(keys)
            sizes = offsets.take(keys + 1) - starts
            query_idx = np.repeat(query_idx, sizes)
            stored_idx = postings.take(concat_ranges(starts, sizes))
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append((query_idx[matches], stored_idx[matches]))
        query_idx, stored_idx = map(np.concatenate, zip(*pairs))
        return query_idx, stored_idx


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
