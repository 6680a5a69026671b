import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    TextGenerator,
    documents,
    collect_sorted,
    read_sample_rows,
    reference_shingles,
    reference_words,
)
from tests.support.metrics import recorded_steps
from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets
from tillhouse.llm.compact_windows import MatchSpans, compact_windows, merge_intervals
from tillhouse.llm.passage_dedup import (
    PassageDedupConfig,
    remove_repeated_passages,
    find_similar_spans,
)
from tillhouse.llm.prefix_filter import select_prefix_positions
from tillhouse.llm.queries import repeated_passages


def make_ragged(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.array(sum(rows, []), np.uint64) << 32, sizes_to_offsets(list(map(len, rows)))
    )


def cartesian_tree_nodes(
    values: list[int], left: int, right: int, min_width: int
) -> list[tuple]:
    if right - left + 1 < min_width:
        return []
    centre = min(range(left, right + 1), key=values.__getitem__)
    return [
        *cartesian_tree_nodes(values, left, centre - 1, min_width),
        (left, centre, right),
        *cartesian_tree_nodes(values, centre + 1, right, min_width),
    ]


def cut(spark, texts) -> list[dict]:
    return collect_sorted(remove_repeated_passages(documents(spark, texts)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 99), unique=True), min_size=1), st.integers(1, 8)
)
def test_windows_match_cartesian_tree_nodes_meeting_min_width(rows, min_width):
    hashes = make_ragged(rows)
    windows = compact_windows(hashes, min_width)
    offsets = hashes.bounds.tolist()
    trees = [
        cartesian_tree_nodes(sum(rows, []), a, b - 1, min_width)
        for a, b in zip(offsets, offsets[1:])
    ]
    assert list(zip(windows.left, windows.centre, windows.right)) == sum(trees, [])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 4)), min_size=1), st.integers(1, 6))
def test_each_subsequence_maps_to_one_window_with_same_min_hash(rows, length):
    hashes = make_ragged(rows)
    windows = compact_windows(hashes, length)
    first, last = windows.starts(length)
    minima = np.repeat(hashes.values[windows.centre] >> 32, last - first + 1).tolist()
    subsequences = [
        row[i : i + length] for row in rows for i in range(len(row) - length + 1)
    ]
    assert minima == list(map(min, subsequences))


def test_merge_intervals_requires_overlap_same_source_and_similar_shift():
    matches = [
        (1, 0, 10, 5),
        (1, 10, 20, 6),
        (1, 25, 30, 5),
        (2, 0, 20, 5),
        (1, 0, 20, 500),
    ]
    matches += [(1, 200, 210, 5), (1, 211, 220, 5)]
    source, first, last, shift = np.array(matches).T
    merged = merge_intervals(
        MatchSpans(0 * source, source, first, last, shift, shift), 2, 10
    )
    assert np.array(merged).T.tolist() == [[0, 1, 0, 30, 5, 6]]


def test_removes_exact_spans_of_later_duplicates_of_at_least_50_words(spark):
    generator = TextGenerator()
    passages = [
        generator.text(size) for size in [49] * 10 + [50] * 60 + [51, 64, 128, 700]
    ]
    sources = [
        f"{generator.text(n)} {passage} {generator.text(9)}"
        for n, passage in enumerate(passages)
    ]
    contexts = [
        (f"É{generator.text(1 + 3 * n)}\n", generator.text(20))
        for n in range(len(passages))
    ]
    copies = [
        f"{a}{passage.upper()}\t {b}" for passage, (a, b) in zip(passages, contexts)
    ]
    rows = cut(spark, sources + copies)
    assert [row["text"] for row in rows] == sources + copies[:10] + [
        a + b for a, b in contexts[10:]
    ]
    assert rows[-1]["n_removed_words"] == 700
    assert [tuple(span.values()) for span in rows[-1]["passages"]] == [
        (220, 920, 73, 1.0)
    ]


def test_removes_near_duplicates_but_keeps_dissimilar_text_and_insertions(spark):
    generator = TextGenerator(1)
    words = generator.words(400)
    insertion = generator.text(40)

    def edit_every_nth_word(step: int, edit) -> str:
        positions = range(step // 2, len(words), step)
        return " ".join(
            edit(word) if i in positions else word for i, word in enumerate(words)
        )

    texts = [
        " ".join(words),
        edit_every_nth_word(70, lambda word: "other"),
        edit_every_nth_word(70, lambda word: f"{word} added"),
        edit_every_nth_word(70, lambda word: ""),
        " ".join([*words[:200], insertion, *words[200:]]),
        edit_every_nth_word(12, lambda word: "unlike"),
    ]
    rows = cut(spark, texts)
    assert [row["text"] for row in rows] == [texts[0], "", "", "", insertion, texts[5]]
    assert all(0.8 <= span["similarity"] < 1 for span in rows[1]["passages"])


def test_removes_duplicates_at_length_and_similarity_thresholds(spark):
    generator = TextGenerator(5)
    passages = [generator.words(50) for _ in range(400)]
    # Replacing the middle word gives a shingle Jaccard similarity of 41/51.
    edited = [[*words[:25], "other", *words[26:]] for words in passages]
    rows = cut(spark, [" ".join(words) for words in passages + edited])
    assert [row["n_removed_words"] for row in rows] == [0] * 400 + [50] * 400


def test_handles_frequent_passages_and_intra_document_repetition(spark):
    generator = TextGenerator(2)
    frequent = generator.text(60)
    unshared = generator.text(60)
    quoting_texts = [f"a{n} {frequent} b{n}" for n in range(300)]
    rows = cut(
        spark,
        [
            *quoting_texts,
            f"{frequent} x " * 50,
            f"{unshared} {unshared}",
            "ho " * 500,
            "ho " * 30_000,
        ],
    )
    assert [row["text"] for row in rows[1:300]] == [f"a{n} b{n}" for n in range(1, 300)]
    assert [row["n_removed_words"] for row in rows[300:]] == [3000, 0, 0, 30_000]


def test_earlier_49_word_quote_does_not_mask_longer_duplicate(spark):
    generator, texts, expected = TextGenerator(3), [], []
    for size in [50, 51, 52, 53, 54, 55] * 4:
        words, source_id = generator.words(size), len(texts) + 2
        contexts = [
            (f"{generator.text(60)} a{n}", f"b{n} {generator.text(60)}")
            for n in range(11)
        ]
        texts += [
            " ".join(["begin", *quote, "end"]) for quote in (words[:49], words[-49:])
        ]
        texts += [" ".join([before, *words, after]) for before, after in contexts]
        expected += [(text, []) for text in texts[source_id - 2 : source_id + 1]]
        expected += [
            (" ".join(context), [(61, 61 + size, source_id, 1.0)])
            for context in contexts[1:]
        ]
    rows = cut(spark, texts)
    actual = [
        (row["text"], [tuple(p.values()) for p in row["passages"][:1]]) for row in rows
    ]
    assert actual == expected


def test_earlier_quotes_do_not_mask_source_of_near_duplicate(spark):
    generator = TextGenerator(6)
    texts = []
    expected = []
    for n_quotes in [1] * 40 + [150] * 4:
        words = generator.words(53)
        edited = [*words[:26], "other", *words[27:]]
        for n, passage in enumerate(
            [*[words[:49], words[-49:]] * n_quotes, words, edited]
        ):
            texts.append(
                " ".join(
                    [
                        *generator.words(59),
                        f"a{n}",
                        *passage,
                        f"b{n}",
                        generator.text(60),
                    ]
                )
            )
        expected += [*[[]] * (2 * n_quotes + 1), [(60, 113, len(texts) - 2, 44 / 54)]]
    assert [
        [tuple(p.values()) for p in row["passages"]] for row in cut(spark, texts)
    ] == expected


def test_finds_sources_among_templated_texts_without_pairwise_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.passage_dedup._BLOCK_TOKENS", 8192)
    generator = TextGenerator(7)
    template = " {} ".join(generator.text(20) for _ in range(3))
    # Two rendered templates share 48 of 68 shingles, or 53 of 63 if one field is the same.
    texts = [template.format(f"a{n}", f"b{n}") for n in range(600)]
    texts += [template.format(f"a{n}", f"c{n}") for n in range(0, 600, 15)]
    with recorded_steps(spark) as steps:
        rows = cut(spark, texts)
    actual = [[tuple(p.values()) for p in row["passages"]] for row in rows]
    assert actual == [[]] * 600 + [[(0, 62, n, 53 / 63)] for n in range(0, 600, 15)]
    shuffle_row_counts = [
        step.rows for step in steps if step.description.startswith("Exchange")
    ]
    assert max(shuffle_row_counts) <= 62 * len(texts)


def test_long_duplicates_do_not_shuffle_one_row_per_window_run_or_token(spark):
    generator = TextGenerator(8)
    texts = [generator.text(5000) for _ in range(10)] * 2
    with recorded_steps(spark) as steps:
        rows = cut(spark, texts)
    actual = [[tuple(p.values()) for p in row["passages"]] for row in rows]
    assert actual == [[]] * 10 + [[(0, 5000, n, 1.0)] for n in range(10)]
    shuffle_row_counts = [
        step.rows for step in steps if step.description.startswith("Exchange")
    ]
    assert 0 < max(shuffle_row_counts) <= 5000 * len(texts) / 50


def test_every_matching_source_contains_a_prefix_token():
    rng = np.random.default_rng(0)
    config = PassageDedupConfig(shortest_words=14)
    n_matches = 0
    for _ in range(300):
        tokens = rng.integers(1, 90, 30).astype(np.uint64)
        sources = [
            np.where(rng.random(30) < 0.2, tokens + 100, tokens) for _ in range(4)
        ]
        doc_freqs = sum(np.isin(tokens, other) for other in sources)
        remaining_mask = rng.random(30) < 0.3
        prefix_tokens = tokens[
            select_prefix_positions(
                tokens, doc_freqs, remaining_mask, config.shortest, config.similarity
            )
        ]
        for source in sources:
            for start, end, _ in find_similar_spans(tokens, source, 0, config):
                if (remaining_mask & np.isin(tokens, source))[start:end].any():
                    n_matches += 1
                    assert np.isin(prefix_tokens, source).any()
    assert n_matches > 100


def test_prefix_filter_skips_frequent_line_below_min_passage_length():
    doc_freqs = np.array([0] * 10 + [2] * 3 + [10**6] * 45 + [0] * 10)
    positions = select_prefix_positions(
        np.arange(68), doc_freqs, np.ones(68, bool), 46, 0.8
    )
    assert positions.tolist() == [10, 11, 12]


def test_removing_masked_duplicate_preserves_other_texts_with_same_id(spark):
    generator = TextGenerator(4)
    words = generator.words(51)
    intro = generator.text(30)
    unrelated = generator.text(200)
    rows = [
        (0, " ".join([*words[:49], "end"])),
        (1, " ".join([*words, generator.text(60)])),
    ]
    rows += [(1, "short"), (2, " ".join([intro, *words])), (2, unrelated), (2, "short")]
    result_df = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert {row["text"] for row in collect_sorted(result_df)[3:]} == {
        intro,
        unrelated,
        "short",
    }


def test_sample_has_no_missed_exact_duplicates_or_false_positives(spark, large_sample):
    words_by_id = {
        doc["doc_id"]: reference_words(doc["text"])
        for doc in read_sample_rows(large_sample)
    }
    seen = set()
    repeated_words = 0
    missed_words = 0
    missed_documents = 0
    for row in collect_sorted(repeated_passages(spark, large_sample)):
        words, removed = words_by_id[row["doc_id"]], set()
        for start, end, source_id, similarity in map(dict.values, row["passages"]):
            removed.update(range(start, end))
            passage = set(reference_shingles(words[start:end]))
            source = set(reference_shingles(words_by_id[source_id]))
            assert source_id < row["doc_id"] and end - start >= 50
            assert len(passage & source) / len(passage) >= similarity >= 0.8
        assert len(removed) == row["n_removed_words"]
        assert reference_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]

        packed = np.array(list(map(hash, words))).tobytes()
        ngram_hashes = [
            hash(packed[8 * i : 8 * (i + 50)]) for i in range(len(words) - 49)
        ]
        repeated = set().union(
            *(
                range(i, i + 50)
                for i, ngram_hash in enumerate(ngram_hashes)
                if ngram_hash in seen
            )
        )
        seen.update(ngram_hashes)
        repeated_words += len(repeated)
        missed_words += len(repeated - removed)
        missed_documents += bool(repeated) and not removed
    assert repeated_words > 0 and missed_words == 0 and missed_documents == 0


def test_finds_source_when_doc_ids_are_duplicated(spark):
    generator = TextGenerator()
    sources = [generator.words(300) for _ in range(3)]
    intro = generator.text(20)
    rows = [(1, " ".join(words)) for words in sources]
    rows += [
        (2 + n, " ".join([intro, *words[35:95]])) for n, words in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    actual = collect_sorted(remove_repeated_passages(docs))
    assert [row["n_removed_words"] for row in actual] == [0, 0, 0, 60, 60, 60]
    assert {row["text"] for row in actual[3:]} == {intro}
