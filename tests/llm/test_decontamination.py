import re
import string
from functools import partial
from unicodedata import normalize

import numpy as np
import pytest

from tests.llm.corpus import (
    TextGenerator,
    documents,
    collect_sorted,
    read_sample_rows,
    reference_shingles,
    reference_words,
)
from tillhouse.llm.decontamination import LeakConfig, find_leaks
from tillhouse.llm.queries import benchmark_leaks
from tillhouse.llm.simhash import HammingIndex, BitVotes

RNG = np.random.default_rng(0)


def find_leaked_item_ids(spark, texts, items, rule=LeakConfig()) -> list[list[int]]:
    leaks_df = find_leaks(
        documents(spark, texts), documents(spark, items, "item_id"), rule
    )
    return [
        [leak["item_id"] for leak in row["leaks"]] for row in collect_sorted(leaks_df)
    ]


@pytest.mark.parametrize("size", [1, 13, 85, 301])
def test_sliding_fingerprints_equal_weighted_votes(size):
    features = RNG.integers(2**64, size=900, dtype=np.uint64)
    is_upweighted = RNG.random(900) < 0.6
    signs = (features[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(
        int
    ) * 2 - 1
    weighted = signs * np.where(is_upweighted, 3, 1)[:, None]
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(weighted[start : start + size].sum(0) > 0)
        )
        for start in range(900 - size + 1)
    ]
    assert (
        BitVotes(features, is_upweighted, size).fingerprints(size).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    fingerprints = RNG.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in RNG.choice(64, n % 14, False)) for n in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("rule", [LeakConfig(), LeakConfig(block_words=300)])
def test_detects_exact_reformatted_and_truncated_items_but_not_fragments(spark, rule):
    generator = TextGenerator()
    items = [generator.text(size) for size in (5, 14, 40, 60, 400, 4)] + [None, ""]
    words = items[3].split()
    cases = [
        (items[0], [0]),
        (f"{generator.text(8185)} {items[2]} {generator.text(9)} {items[1]}", [1, 2]),
        (f'"{items[4].upper().replace(" ", ",\n")}"', [4]),
        (" ".join(words[6:-4]), [3]),
        (" ".join(words[:40]) + " " + generator.text(20), []),
        (" ".join([*words[:30], generator.text(99), *words[30:]]), []),
        (" ".join(reversed(words)), []),
        (items[5], []),
    ]
    texts, expected = map(list, zip(*cases))
    assert find_leaked_item_ids(spark, texts, items, rule) == expected


def test_detection_ignores_case_and_typography_across_scripts(spark):
    items = ["l'été où Émile déjà ñoño große Straße", "ο δρόμος της πόλης είναι μακρύς"]
    transforms = [
        str.upper,
        partial(normalize, "NFD"),
        lambda item: item.replace(" ", "\N{NO-BREAK SPACE}"),
        lambda item: "«" + item.replace("'", "’").replace(" ", "—") + "»",
    ]
    texts = [transform(item) for transform in transforms for item in items]
    assert find_leaked_item_ids(spark, texts, items) == [[0], [1]] * len(transforms)


def test_detects_lightly_edited_items(spark):
    generator = TextGenerator(1)
    items = [generator.text(30 + n) for n in range(100)]
    edited = [generator.edited(item, (len(item.split()) - 4) // 25) for item in items]
    actual = find_leaked_item_ids(
        spark,
        [f"{generator.text(30)} {text} {generator.text(30)}" for text in edited],
        items,
    )
    assert sum(leaks == [n] for n, leaks in enumerate(actual)) >= 97


def test_ignores_shared_benchmark_boilerplate(spark):
    generator = TextGenerator(2)
    boilerplate = generator.text(60)
    items = [f"{boilerplate} {generator.text(8)}" for _ in range(20)]
    assert find_leaked_item_ids(
        spark, [f"{boilerplate} {generator.text(8)}", items[7]], items
    ) == [[], [7]]


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaked_item_ids(spark, [TextGenerator().text(50)], []) == [[]]


def test_sample_leaks_match_brute_force(spark, sample):
    def build_shingles(text: str) -> set:
        cleaned = re.sub(f"[{re.escape(string.punctuation)}]", " ", text.casefold())
        return set(reference_shingles(reference_words(cleaned)))

    item_shingles = {
        row["item_id"]: build_shingles(row["text"])
        for row in read_sample_rows(sample, "benchmark")
    }
    rows = collect_sorted(benchmark_leaks(spark, sample))
    for doc, row in zip(read_sample_rows(sample), rows, strict=True):
        doc_shingles = build_shingles(doc["text"])
        expected = [
            item_id
            for item_id, shingles in item_shingles.items()
            if len(shingles & doc_shingles) >= 0.8 * len(shingles)
        ]
        assert [leak["item_id"] for leak in row["leaks"]] == expected
        assert row["contaminated"] == bool(expected)
    assert any(row["contaminated"] for row in rows)
