"""Tokenize text into 64-bit word and shingle hashes directly from Arrow's UTF-8 buffers."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

SHINGLE_WORDS = 5
WHITESPACE = string.whitespace
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII `separators` to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


WHITESPACE_TABLE = make_normalization_table(WHITESPACE)
PUNCTUATION_TABLE = make_normalization_table(WHITESPACE + string.punctuation)


def normalize_bytes(
    texts: pa.Array, table: bytes | None, margin: int = 1
) -> RaggedArray:
    """Pad each text's bytes with `margin` spaces per side and translate by `table`, if given."""
    binary_type = pa.large_binary()
    padding = pa.scalar(b" " * margin, binary_type)
    separator = pa.scalar(b"", binary_type)
    padded = pc.binary_join_element_wise(
        padding, texts.cast(binary_type), padding, separator
    )
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    content = padded.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    return RaggedArray(np.frombuffer(content.translate(table), np.uint8), offsets)


@dataclass(frozen=True)
class Words:
    """Word hashes and byte offsets for a batch of tokenized texts."""

    hashes: RaggedArray
    _edges: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> Words:
        content = normalize_bytes(texts, table)
        in_word = content.values != SPACE
        spans = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
        starts = np.ascontiguousarray(spans[:, 0])
        hashes = _hash_spans(content.values, starts, spans[:, 1] - starts)
        offsets = np.searchsorted(starts, content.bounds)
        return cls(RaggedArray(hashes, offsets), spans, content.bounds + 1)

    def lengths(self) -> np.ndarray:
        """Return the byte length of each word in the batch."""
        return self._edges[:, 1] - self._edges[:, 0]

    def byte_spans(self, row: int) -> np.ndarray:
        """Return the start and end UTF-8 byte offsets of each word in one text."""
        return (
            RaggedArray(self._edges, self.hashes.bounds)[row] - self._text_starts[row]
        )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` words, in order. A shorter non-empty row yields one shingle."""
    sizes, padding = words.sizes(), width - 1
    starts = words.bounds[:-1] + padding * np.arange(len(words))
    length = len(words.values) + padding * len(words)
    padded = np.zeros(length + padding, np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values

    hashes = padded[:length].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + length]
    counts = np.maximum(sizes - padding, np.minimum(sizes, 1))
    return RaggedArray(
        mix64(hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte chunks; most words fit in a single chunk."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=(1,))

    def load_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

    hashes = mix64(
        load_chunks(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = load_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    hashes[long_spans] += RaggedArray(
        mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
        sizes_to_offsets(tail_counts),
    ).sums()
    return hashes
