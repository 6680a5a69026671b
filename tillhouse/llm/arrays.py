"""NumPy helpers for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit hashes in ascending order.

    Sorting with the indices packed into the low bits is several times faster than `argsort`.
    Only hashes with identical high bits can end up out of order and need a second pass.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=hashes.dtype)
    )
    order = packed.view(np.int64) & 2**index_bits - 1
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        return order[np.argsort(sorted_hashes, kind="stable")]
    return order


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, list[pa.Array]]:
    """Flatten lists of structs into parent row indices and one array per field."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().flatten()


def nest(rows: np.ndarray, row_count: int, **fields: np.ndarray) -> pa.ListArray:
    """Group fields into lists of structs, reversing `unnest`. `rows` must be sorted ascending."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray, dtype: type) -> RaggedArray:
        """Convert a list array without nulls, viewing its values as a `dtype` of the same width."""
        offsets = sizes_to_offsets(lists.value_lengths().to_numpy())
        return cls(lists.flatten().to_numpy(False).view(dtype), offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.ListArray:
        """Convert to a list array, viewing uint64 as int64 since Spark has no unsigned integers."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        non_empty = self.sizes() > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])
