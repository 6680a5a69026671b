import base64
import hashlib
import os
import struct
import sys
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, collect_sorted, read_sample_rows
from tillhouse.llm import byte_bpe
from tillhouse.llm.byte_bpe import DEFAULT_RANKS, SPLIT_PATTERN, ByteBpe
from tillhouse.llm.queries import token_digests

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "\0",
    "▁",
    "⁇",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "é",
    "漢",
    "😀",
    "42",
    "½",
    ".",
    "<|endoftext|>",
    "<unk>",
    "Ġ",
    "́",
]


def both(name: str, pattern: str = SPLIT_PATTERN) -> tuple[ByteBpe, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_ranks(str(path), pattern), reference


@pytest.fixture(scope="module")
def default():
    return both(DEFAULT_RANKS)


@pytest.fixture(
    scope="module",
    params=[
        (DEFAULT_RANKS,),
        ("byte_bpe_multi_50k.tiktoken",),
        (DEFAULT_RANKS, r"\S+\s*|\s+"),
    ],
)
def pair(request):
    return both(*request.param)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(pair, texts):
    tokenizer, reference = pair
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_numbers(default):
    tokenizer, reference = default
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # A contraction's apostrophe is grouped with the preceding character only if that is a symbol.
    texts = [
        "".join(f"{char}'s " for char in batch) for batch in batched(characters, 500)
    ]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, ids in zip(texts, actual)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_long_pre_token_merges_match_tiktoken(default):
    tokenizer, reference = default
    texts = ["a" * 20_001, "ab" * 9000 + " " * 5000 + "=" * 4097]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_model_scores_pieces_by_negative_rank(default):
    model = sentencepiece.SentencePieceProcessor(model_proto=default[0].model)
    rank = default[1].encode_single_token("hello")
    assert (model.id_to_piece(rank), model.get_score(rank)) == ("hello", -rank)


def test_token_digests_match_tiktoken(spark, sample, default):
    def build_expected_row(doc_id: int, text: str) -> list:
        ids = default[1].encode_ordinary(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return [
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]

    actual = [
        list(row.values()) for row in collect_sorted(token_digests(spark, sample))
    ]
    assert actual == [
        build_expected_row(row["doc_id"], row["text"])
        for row in read_sample_rows(sample)
    ]


def test_decodes_valid_ids_and_returns_null_for_unknown_ids(spark, default):
    encoded_df = byte_bpe.encode_documents(
        documents(spark, ["Grüße!", None]), default[0]
    )
    edge_cases_df = spark.sql(
        "SELECT * FROM VALUES (2, array(1, 50256)), (3, array(-1)), (4, NULL)"
    )
    ids_df = encoded_df.select("doc_id", "token_ids").union(edge_cases_df)
    decoded = [
        row["decoded"]
        for row in collect_sorted(byte_bpe.decode_documents(ids_df, default[0]))
    ]
    assert decoded == ["Grüße!".encode(), b"", None, None, b""]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe([b"a", b"b", b"ab"])
