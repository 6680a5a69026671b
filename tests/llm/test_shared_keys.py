from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm.arrays import RaggedArray, mix64, concat_ranges
from tillhouse.llm.shared_keys import Entries, find_shared_keys
from tillhouse.scratch import Scratch


def run_trace_shared_keys(spark, texts: list[tuple[int, list[int]]]) -> list[tuple]:
    column_names = ["doc_id", "place", "earliest", "earliest_place", "times"]

    def extract_entries(batch):
        keys = RaggedArray.from_arrow(batch["keys"], np.uint64)
        return Entries(
            keys.owners(), [mix64(keys.values), concat_ranges(0, keys.sizes())]
        )

    def build_output(labels, entries, shared, key_stats):
        row_indices, (_, positions) = entries.take(shared)
        entry_columns = labels["doc_id"].take(row_indices), positions
        return pa.table(
            [*entry_columns, key_stats.earliest, key_stats.place, key_stats.times],
            column_names,
        )

    with Scratch(spark) as scratch:
        shared_keys_df = find_shared_keys(
            spark.createDataFrame(texts, "doc_id long, keys array<long>"),
            scratch,
            labels=["doc_id"],
            entries_of=extract_entries,
            kinds=(np.uint64, np.int32),
            conclude=build_output,
            schema="doc_id long, place int, earliest long, earliest_place int, times long",
        )
        return sorted(map(tuple, shared_keys_df.collect()))


def reference_shared_keys(texts: list[tuple[int, list[int]]]) -> list[tuple]:
    inverted_index = defaultdict(list)
    for doc_id, keys in texts:
        for position, key in enumerate(keys):
            inverted_index[key].append((doc_id, position))
    shared = (
        postings
        for postings in inverted_index.values()
        if min(postings)[0] < max(postings)[0]
    )
    return sorted(
        (*posting, *min(postings), len(postings))
        for postings in shared
        for posting in postings
    )


def test_finds_shared_keys_across_groups_with_duplicate_ids_and_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.shared_keys._GROUP_KEYS", 128)
    rng = np.random.default_rng(0)
    ids = [-(2**63), 2**63 - 1, *rng.integers(-60, 60, 300).tolist()]
    texts = [
        (n, [*rng.integers(1, 4000, rng.integers(60)).tolist(), 0, 0]) for n in ids
    ]
    texts += [(7, [-1, -2, -1] * 50)] * 5 + [(8, [])]
    assert run_trace_shared_keys(spark, texts) == reference_shared_keys(texts)


@pytest.mark.parametrize("texts", [[], [(1, [])], [(1, [5, 5]), (1, [5]), (2, [6])]])
def test_ignores_keys_in_fewer_than_two_documents(spark, texts):
    assert run_trace_shared_keys(spark, texts) == []


def test_pack_round_trip_preserves_records_and_empty_rows():
    dtypes = np.uint64, np.int32, np.bool_
    rows = [1, 1, 3]
    fields = [[2**64 - 1, 0, 9], [-(2**31), 2**31 - 1, -1], [True, False, True]]
    entries = Entries(np.array(rows), list(map(np.array, fields, dtypes)))
    packed = entries.packed(5, dtypes)
    assert [len(payload) for payload in packed.to_pylist()] == [0, 26, 0, 13, 0]
    unpacked = Entries.unpacked(packed, dtypes)
    assert (unpacked.rows.tolist(), [field.tolist() for field in unpacked.fields]) == (
        rows,
        fields,
    )
