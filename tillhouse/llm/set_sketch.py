"""SetSketch: a compact, mergeable sketch of a set for similarity estimation.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element
generates an exponentially distributed value for every register. A register stores the minimum,
quantized on a logarithmic scale with base `BASE`. The probability that two sets have the same value
in a register is then approximately their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

# The paper's settings for two-byte registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_MAX_STEPS_PER_BATCH = 128
_CHOICE_BITS = 22
_SEARCH_STEPS = 14


def sketch(sets: RaggedArray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set gives all zeros.

    Each element generates values in ascending order with exponential spacings, assigning each to a
    random register. It stops once it cannot lower any minimum, so in a large set it generates one.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    set_ids = sets.owners()
    states = sets.values
    last_values = 0.0
    steps = 1
    while len(states):
        next_states = (
            states + GOLDEN_GAMMA * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
        )
        draws = mix64(next_states)
        uniform = ((draws >> _CHOICE_BITS).view(np.int64) + 0.5) * 2.0 ** (
            _CHOICE_BITS - 64
        )
        values = last_values - np.cumsum(np.log(uniform), axis=0)
        register_ids = (
            draws.view(np.int64) & (2**_CHOICE_BITS - 1)
        ) * num_registers >> _CHOICE_BITS
        np.minimum.at(
            minima.ravel(),
            (register_ids + set_ids * num_registers).ravel(),
            values.ravel(),
        )

        active = np.flatnonzero(values[-1] < minima.max(1)[set_ids])
        set_ids = set_ids[active]
        states = next_states[-1, active]
        last_values = values[-1, active]
        steps = min(2 * steps, _MAX_STEPS_PER_BATCH)
    levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class RegisterComparison:
    """Per pair of sketches, the number of registers where the first is higher, lower or equal."""

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    first_share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> RegisterComparison:
        """Compare sketches row by row, given the exact set sizes. Sets must be non-empty."""
        higher = (left > right).sum(1, np.int32)
        lower = (left < right).sum(1, np.int32)
        return cls(
            higher,
            lower,
            left.shape[1] - higher - lower,
            left_size / (left_size + right_size),
        )

    def most_possible(self) -> np.ndarray:
        """Return the upper bound on similarity, reached when one set is a subset of the other."""
        smaller_share = np.minimum(self.first_share, 1 - self.first_share)
        return smaller_share / (1 - smaller_share)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the joint log-likelihood of the three counts for a given Jaccard similarity."""

        def compute_prob_higher(
            share: np.ndarray, other_share: np.ndarray
        ) -> np.ndarray:
            difference = np.maximum(share - other_share * similarity, 1e-12)
            return -np.log1p(-difference * (BASE - 1) / BASE) / np.log(BASE)

        p_higher = compute_prob_higher(self.first_share, 1 - self.first_share)
        p_lower = compute_prob_higher(1 - self.first_share, self.first_share)
        unequal_term = self.higher * np.log(p_higher) + self.lower * np.log(p_lower)
        return unequal_term + self.equal * np.log(
            np.maximum(1 - p_higher - p_lower, 1e-12)
        )

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search (the likelihood is unimodal)."""
        low = np.zeros(len(self.equal))
        high = self.most_possible()
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, similarity: float, max_log_ratio: float = 10.0) -> np.ndarray:
        """Return whether each pair could reach the given similarity.

        False if the set sizes rule it out, or a lower similarity is more likely by `max_log_ratio`
        nats. At 10 nats, the false negative rate is about 4 per million pairs at that similarity.
        """
        estimate = self.estimate()
        is_plausible = (
            self.log_likelihood(estimate) - self.log_likelihood(similarity)
            < max_log_ratio
        )
        return (self.most_possible() > similarity - 1e-9) & (
            (estimate >= similarity) | is_plausible
        )
