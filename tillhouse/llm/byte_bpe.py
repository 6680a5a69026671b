"""Byte-level BPE tokenization using SentencePiece and a token rank file.

SentencePiece merges characters, whereas a rank file defines merges over bytes. Each byte is
therefore mapped to a printable character, and each token to a piece scored by its negative rank.
Merging the highest-scoring pair, leftmost first, then reproduces the rank file's merge order. The
model is built from the vocabulary without training or normalisation. No step requires a shuffle.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.frames import apply_arrow_batches, sanitise_text, with_fields
from tillhouse.llm.words import SPACE, normalize_bytes

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default vocabulary. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 1 << 20

# Larger batches contain more repeated words, which are encoded only once.
_BATCH_BYTES = 6 << 20
_PRE_TOKEN_BATCH_SIZE = 64

# Printable ASCII maps to itself; all other bytes map into the Latin Extended range.
_BYTE_TO_UNICODE = {
    byte: byte if 0x21 <= byte <= 0x7E else 0x100 + byte for byte in range(256)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}
_BYTE_CODE_POINTS = np.array(list(_BYTE_TO_UNICODE.values()), "<u2")
_UNKNOWN_PIECE = "⁇"
_LETTER_OR_NUMBER = regex.compile(r"[\p{L}\p{N}]")
_NONCHARACTER = "\uffff"


class ByteBpe:
    """Byte-level BPE tokenizer whose IDs are the ranks of `tokens`. Serialised with each task."""

    def __init__(self, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN):
        if len(tokens) > MAX_TOKENS:
            raise ValueError(f"A vocabulary may have at most {MAX_TOKENS} tokens.")
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        pieces = [_token_to_piece(token) for token in tokens]
        self.model = serialise_model(pieces)
        self._tokens = pa.array(map(_piece_to_token, pieces), pa.binary())
        self._split = regex.compile(split_pattern)

    @classmethod
    def from_ranks(
        cls, path: str | None = None, split_pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Load a file with one Base64 token and rank per line, by default from `$TOKENIZER_DIR`."""
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        lines = filter(None, map(bytes.split, ranks_path.read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError(
                f"The ranks in {ranks_path} do not run from 0 without a gap."
            )
        return cls([tokens[rank] for rank in range(len(tokens))], split_pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token IDs, processing each distinct phrase and pre-token only once."""
        phrases = (
            _split_at_spaces(texts)
            if self._split.pattern == SPLIT_PATTERN
            else _to_singleton_lists(texts)
        )
        return _flat_map(phrases, self._split_and_merge)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, or to null if it contains an invalid ID."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_valid, flat_ids, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def _split_and_merge(self, phrases: pa.Array) -> pa.ListArray:
        split = partial(self._split.findall, concurrent=False)
        if unsupported_chars := _find_unsupported_chars(phrases):
            split = partial(
                self._split_masked,
                dict.fromkeys(map(ord, unsupported_chars), _NONCHARACTER),
            )
        pre_tokens = pa.array(
            list(map(split, phrases.to_numpy(False))), pa.list_(pa.string())
        )
        return _flat_map(pre_tokens, self._merge)

    def _split_masked(self, replacements: dict[int, str], phrase: str) -> list[str]:
        """Split the original phrase at the boundaries found after applying `replacements`."""
        matches = self._split.finditer(phrase.translate(replacements))
        return [phrase[match.start() : match.end()] for match in matches]

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token IDs of each pre-token. An exact vocabulary match maps to a single ID.

        Pre-tokens are passed to SentencePiece in batches, each followed by a space. No piece
        contains a space, so merges never cross one and its unknown ID marks the pre-token's end.
        """
        raw_bytes = normalize_bytes(pre_tokens, table=None, margin=0)
        code_points = np.insert(
            _BYTE_CODE_POINTS[raw_bytes.values], raw_bytes.bounds[1:], SPACE
        )
        joined_text = code_points.tobytes().decode("utf-16-le")
        batch_starts = (raw_bytes.bounds + np.arange(len(raw_bytes.bounds)))[
            :-1:_PRE_TOKEN_BATCH_SIZE
        ].tolist()
        batches = [
            joined_text[start:end]
            for start, end in pairwise([*batch_starts, len(joined_text)])
        ]
        ids = np.fromiter(
            chain.from_iterable(map(self._processor.encode, batches)), np.int32
        )
        in_vocab = ids < len(self._tokens)
        merged = RaggedArray(ids, np.append(0, np.flatnonzero(~in_vocab) + 1)).where(
            in_vocab
        )
        exact_match_ids = pc.index_in(pre_tokens.cast(pa.binary()), self._tokens)
        return pc.if_else(
            exact_match_ids.is_valid(),
            _to_singleton_lists(exact_match_ids),
            merged.to_arrow(),
        )


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids` and `n_tokens` columns.

    Null or empty text yields no tokens, and special tokens are treated as ordinary text. Rows are
    encoded independently, regardless of ID. Existing columns with the same names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts)
        return ids, ids.value_lengths()

    schema = "token_ids array<int>, n_tokens long"
    return with_fields(
        docs,
        apply_arrow_batches(
            encode_batch, schema, sanitise_text(), most_bytes=_BATCH_BYTES
        ),
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add the `decoded` bytes of `token_ids`: empty for a null list, null for an unknown ID."""
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    decoded = apply_arrow_batches(
        lambda batch: [tokenizer.decode(batch)], "decoded binary", ids
    )
    return with_fields(encoded_docs, decoded)


def encode_and_decode(
    docs: DataFrame, tokenizer: ByteBpe, packed: bool = False
) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in a single JVM-to-Python round trip.

    If `packed`, `token_ids` holds contiguous little-endian 32-bit integers for trainers to mmap.
    """

    def encode_and_decode_batch(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts)
        return (
            _pack_token_ids(ids) if packed else ids,
            ids.value_lengths(),
            tokenizer.decode(ids),
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded binary"
    return with_fields(
        docs,
        apply_arrow_batches(
            encode_and_decode_batch, schema, sanitise_text(), most_bytes=_BATCH_BYTES
        ),
    )


def serialise_model(pieces: Sequence[str]) -> bytes:
    """Serialise a SentencePiece BPE model in which piece `i` has ID `i` and score `-i`.

    Field numbers and enum values come from SentencePiece's `ModelProto`.
    """
    scored_pieces = (
        _encode_field(1, p.encode()) + _encode_field(2, float(-rank))
        for rank, p in enumerate(pieces)
    )
    unknown_piece = _encode_field(1, _UNKNOWN_PIECE.encode()) + _encode_field(3, 2)
    trainer_spec = (
        _encode_field(3, 2)
        + _encode_field(4, len(pieces) + 1)
        + _encode_field(40, len(pieces))
    )
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    entries = b"".join(
        _encode_field(1, entry) for entry in (*scored_pieces, unknown_piece)
    )
    return entries + _encode_field(2, trainer_spec) + _encode_field(3, normalizer_spec)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _find_unsupported_chars(phrases: pa.Array) -> list[str]:
    """Find characters that `regex` classifies as letters or numbers but Arrow does not yet.

    Arrow 23 and tiktoken 0.14 both follow Unicode 16, so tiktoken splits these as symbols.
    """
    non_ascii = phrases.filter(pc.invert(pc.string_is_ascii(phrases)))
    unique_chars = "".join(set("".join(non_ascii.to_numpy(False))))
    alnum_chars = pa.array(_LETTER_OR_NUMBER.findall(unique_chars), pa.string())
    return alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()


def _split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Split before each space adjacent to printable ASCII, where `SPLIT_PATTERN` always splits."""
    raw_bytes = normalize_bytes(texts, table=None, margin=0)
    is_printable = (raw_bytes.values > SPACE) & (raw_bytes.values < 0x7F)
    is_boundary = np.zeros(len(is_printable) + 1, bool)
    is_boundary[raw_bytes.bounds] = True
    is_boundary[1:-2] |= (raw_bytes.values[1:-1] == SPACE) & (
        is_printable[:-2] | is_printable[2:] & ~is_boundary[2:-1]
    )
    offsets = np.flatnonzero(is_boundary)
    buffers = map(pa.py_buffer, (offsets, raw_bytes.values))
    phrases = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return _make_list_array(np.searchsorted(offsets, raw_bytes.bounds), phrases)


def _to_singleton_lists(items: pa.Array) -> pa.ListArray:
    return _make_list_array(np.arange(len(items) + 1), items)


def _flat_map(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map `func` over each list, evaluating each distinct item only once."""
    items = lists.flatten().dictionary_encode()
    mapped = func(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(mapped.offsets.take(lists.offsets), mapped.values)


def _make_list_array(offsets: np.ndarray, items: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    buffers = [4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
