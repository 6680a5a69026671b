import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_shingles, reference_words
from tillhouse.llm.frames import slice_batches
from tillhouse.llm.words import Words, shingles

TEXTS = st.lists(st.text("aaAAb\0é😀\xa0 \n\t\x0b\x1c", max_size=60), max_size=6)


def is_same_partition(labels, items) -> bool:
    """Return whether distinct labels map one-to-one to distinct items."""
    return (
        len(set(labels)) == len(set(items)) == len(set(zip(labels, items, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    actual = shingles(words.hashes, width)
    expected = [reference_shingles(reference_words(text), width) for text in texts]
    assert actual.sizes().tolist() == list(map(len, expected))
    assert is_same_partition(actual.values.tolist(), sum(expected, []))
    assert actual.distinct().sizes().tolist() == [len(set(row)) for row in expected]
    for row, text in enumerate(texts):
        assert [
            text.encode()[start:end].lower() for start, end in words.byte_spans(row)
        ] == reference_words(text)


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    long_words = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ]
    texts = [
        *long_words,
        "xxxxxxxx" + "aaaaaaaabbbbbbbb",
        "xxxxxxxx" + "bbbbbbbbaaaaaaaa",
    ]
    assert len(np.unique(Words.of(pa.array(texts)).hashes.values)) == len(texts)


def test_slices_preserve_rows_and_respect_byte_limit_except_for_oversized_rows():
    batch = pa.array(["x" * 100] * 50 + ["y" * 9000] + [""] * 50)
    slices = list(slice_batches([batch, batch[:0]], most_bytes=2000))
    assert pa.concat_arrays(slices) == batch
    assert all(len(part) == 1 or part.nbytes <= 2000 for part in slices)
