from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import asc, desc

from tests.support.compare import collect_tuples
from tillhouse.operators.bit_filter import bloom_filter_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_aggregate, find_new_rows, upsert
from tillhouse.operators.ranking import (
    exact_median,
    number_duplicates,
    rank_with_running_total,
)


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stretch, is_split", [(2000, False), (7, True)])
def test_number_duplicates_matches_with_and_without_skew_splitting(
    spark, stretch, is_split
):
    rng = Random(1)
    rows = [
        (rng.choice("aaaaaabcdef"), pos) for pos in rng.sample(range(-400, 400), 300)
    ]
    key_counts, expected = Counter(), []
    for key, position in sorted(rows):
        expected.append((key, position, key_counts[key]))
        key_counts[key] += 1

    df = spark.createDataFrame(rows, "key string, position long")
    numbered_df = number_duplicates(df, ["key"], "position", "ordinal", stretch)
    assert collect_tuples(numbered_df) == expected
    assert ("_stretch" in get_executed_plan(numbered_df)) == is_split


def test_number_duplicates_detects_and_splits_skewed_group(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    numbered_df = number_duplicates(df, ["key"], "id", "ordinal")
    mismatched_df = numbered_df.where("ordinal != if(key = -1, id div 3, 0)")
    assert "_stretch" in get_executed_plan(mismatched_df)
    assert mismatched_df.isEmpty()


def test_running_totals_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(2)
    rows = [
        (f"c{n}", Decimal(rng.choice([-3, 5, 5, 5, 900])) / 100) for n in range(200)
    ]
    df = spark.createDataFrame(rows, "name string, amount decimal(22,2)")
    ranked_df = rank_with_running_total(df, [desc("amount"), asc("name")], "amount")

    names, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    expected = list(
        zip(range(1, 201), names, accumulate(amounts), [sum(amounts)] * 200)
    )
    assert (
        collect_tuples(ranked_df, "place", "name", "running_total", "grand_total")
        == expected
    )


def test_median_of_odd_even_and_repeated_values(spark):
    rng = Random(3)
    groups = {
        n: [Decimal(rng.randint(1, 6)) / 100 for _ in range(n)] for n in range(1, 25)
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    medians_df = exact_median(
        spark.createDataFrame(rows, "g int, v decimal(10,2)"), "g", "v"
    )
    assert collect_tuples(medians_df) == [
        (n, n, median(values)) for n, values in groups.items()
    ]


def reference_component_roots(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = Random(4)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2999, leaf) for leaf in range(2000, 2100)),
        *((rng.randint(3000, 3300), rng.randint(3000, 3300)) for _ in range(200)),
        *((4000, 4000), (4001, 4002), (4002, 4001)),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_tuples(components_df) == reference_component_roots(edges)


def test_upsert_overwrites_only_specified_columns_even_with_null(spark):
    schema = "shop int, code string, name string, since int"
    target_df = spark.createDataFrame(
        [(1, "a", "old", None), (1, "b", "old", 1)], schema
    )
    source_df = spark.createDataFrame([(1, "a", None, 2), (2, "a", "new", 2)], schema)
    keys = ["shop", "code"]
    assert collect_tuples(upsert(target_df, source_df, keys, overwrite=["name"])) == [
        (1, "a", None, None, "updated"),
        (1, "b", "old", 1, "kept"),
        (2, "a", "new", 2, "inserted"),
    ]
    assert collect_tuples(
        upsert(target_df, source_df.limit(0), keys).drop("action")
    ) == collect_tuples(target_df)
    assert collect_tuples(find_new_rows(source_df, target_df, keys)) == [
        (2, "a", "new", 2)
    ]


def test_join_aggregate_uses_skew_join_when_broadcast_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    mismatched_df = joined_df.where("coalesce(count, 0) != if(id % 3 = 0, 30000, 1)")
    assert "skew=true" in get_executed_plan(mismatched_df)
    assert mismatched_df.isEmpty()


@pytest.mark.parametrize(
    "words, most_passing", [(4, 30_000), (1000, 1100), (1 << 21, 1000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_passing):
    df = spark.range(30_000).selectExpr("id", "string(id) AS key")
    filtered_df = bloom_filter_rows(df, df.where("id % 30 = 0"), "key", words)
    assert (
        filtered_df.where("id % 30 = 0").count()
        == 1000
        <= filtered_df.count()
        <= most_passing
    )
