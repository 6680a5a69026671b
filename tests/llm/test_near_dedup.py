from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    TextGenerator,
    documents,
    collect_sorted,
    reference_shingles,
    reference_words,
)
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_tuples,
)
from tests.support.metrics import recorded_steps
from tillhouse.llm import near_dedup, set_sketch, sql
from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, mix64
from tillhouse.llm.near_dedup import NearDedupConfig
from tillhouse.llm.queries import near_duplicates


def build_sketches(*sets: range) -> np.ndarray:
    values = mix64(np.concatenate([np.array(elements, np.uint64) for elements in sets]))
    return set_sketch.sketch(
        RaggedArray(values, sizes_to_offsets(list(map(len, sets)))), 240
    )


def brute_force_components(texts: list[str | None], width: int) -> list[int]:
    shingles = [set(reference_shingles(reference_words(text), width)) for text in texts]
    roots = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 5 * len(shingles[i] & shingles[j]) >= 4 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def test_merged_sketches_equal_sketch_of_union():
    empty, singleton, large, union = build_sketches(
        range(0), range(1), range(1, 5000), range(5000)
    )
    assert not empty.any() and singleton.all()
    assert (set_sketch.merge(set_sketch.merge(empty, singleton), large) == union).all()


@pytest.mark.parametrize(
    "size, other_size, common", [(9, 9, 8), (400, 500, 400), (900, 600, 500)]
)
def test_jaccard_estimates_are_accurate_with_no_false_negatives(
    size, other_size, common
):
    starts = range(0, 3_000_000, 10_000)
    jaccard = common / (size + other_size - common)
    left = build_sketches(*(range(start, start + size) for start in starts))
    right = build_sketches(
        *(range(s + size - common, s + size - common + other_size) for s in starts)
    )
    sizes = np.full(len(left), size), np.full(len(left), other_size)
    comparison = set_sketch.RegisterComparison.of(left, right, *sizes)
    assert comparison.equal.mean() / 240 == pytest.approx(jaccard, abs=0.01)
    assert comparison.estimate().mean() == pytest.approx(jaccard, abs=0.01)
    assert comparison.estimate().std() <= 1.1 * np.sqrt(jaccard * (1 - jaccard) / 240)
    assert (comparison.may_reach(0.8) == (jaccard >= 0.8)).all()


def test_sample_groups_match_reference_sql(spark, sample):
    assert_same_rows(
        collect_rows(near_duplicates(spark, sample)),
        run_sql(sample, sql.NEAR_DUPLICATES),
    )


@pytest.mark.parametrize(
    "rule", [NearDedupConfig(shingle_words=2, tile_side=8), NearDedupConfig()]
)
def test_groups_match_brute_force(spark, rule):
    generator = TextGenerator()
    excluded_base = generator.text(150)
    included_base = generator.text(150)
    chain = [generator.text(150)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 3))
    texts = [
        generator.edited(base, 1 + n % 9)
        for base in (excluded_base, included_base)
        for n in range(90)
    ]
    # Near-duplicate pairs that share LSH buckets with a group they do not belong to.
    near_misses = [generator.edited(included_base, 4 + n) for n in range(20)]
    texts += [
        *near_misses,
        *(f"{text} x" for text in near_misses),
        *chain,
        *[included_base] * 40,
        included_base.upper(),
    ]
    texts += [None, None, "", " ", "One", "one\n", "É", "é"]
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    generator.chance.shuffle(texts)

    rows = collect_sorted(
        near_dedup.near_duplicate_groups(documents(spark, texts), rule)
    )
    expected = brute_force_components(texts, rule.shingle_words)
    assert [row["component_id"] for row in rows] == expected
    assert [row["kept"] for row in rows] == [
        root == n for n, root in enumerate(expected)
    ]


@pytest.mark.parametrize("side, n_shingles", [(10, 1), (128, 100_000)])
def test_tiles_are_bounded_and_cover_each_cross_label_pair_once(
    spark, side, n_shingles
):
    ids_df = spark.range(300).selectExpr("id AS member", f"{n_shingles} AS n_shingles")
    label_expr = "if(member < 20, member, -1) AS label"
    members_df = ids_df.selectExpr("*", "0 AS band", "7L AS bucket", label_expr)
    sketches_df = ids_df.selectExpr(
        "*", "member AS doc_id", "X'00' AS sketch", "'' AS text"
    )
    tiles = [
        row["members"]
        for row in collect_rows(near_dedup._build_tiles(members_df, sketches_df, side))
    ]
    pairs = [
        frozenset((left["doc_id"], right["doc_id"]))
        for tile in tiles
        for left, right in combinations(tile, 2)
        if left["label"] != right["label"] and left["side"] + right["side"] == 0
    ]
    assert len(pairs) == len(set(pairs)) == 20 * 280 + 20 * 19 // 2
    assert len(tiles) <= 3 + 2 * 28 and max(map(len, tiles)) <= 40


def test_keeps_one_row_per_group_with_duplicate_input_rows(spark):
    text_a = TextGenerator(1).text(50)
    text_b = TextGenerator(2).text(50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " x"),
        (3, None),
        (4, None),
        (None, text_a),
        (5, text_b),
    ]
    deduped_df = near_dedup.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert collect_tuples(deduped_df) == [
        (1, text_a),
        (3, None),
        (4, None),
        (5, text_b),
        (None, text_a),
    ]


def test_duplicate_ids_do_not_cause_join_fanout(spark):
    texts = [TextGenerator(seed).text(50) for seed in range(40)]
    rows = [(1, text) for text in texts] + [
        (2 + n, f"{text} x") for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    with recorded_steps(spark) as steps:
        actual = collect_rows(near_dedup.near_duplicate_groups(docs))
    assert [row["component_id"] for row in actual] == [1] * len(rows)
    assert max(step.rows for step in steps if step.scans("text")) == len(rows)
