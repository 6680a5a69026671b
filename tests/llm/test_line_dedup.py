from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TextGenerator, documents, collect_sorted, read_sample_rows
from tests.support.compare import collect_tuples
from tillhouse.llm.line_dedup import MIN_BLOCK_LENGTH, delete_common_blocks
from tillhouse.llm.patience import align
from tillhouse.llm.queries import deduplicated_lines

A, B, C, D, OWN = (TextGenerator(seed).text(8) for seed in range(5))


def run_line_dedup(spark, *texts: list[str]) -> list[dict]:
    return collect_sorted(
        delete_common_blocks(documents(spark, ["\n".join(text) for text in texts]))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_matches_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(matches)
    )


@settings(deadline=None, database=None)
@given(st.permutations(range(12)))
def test_alignment_of_unique_items_is_longest_common_subsequence(items):
    lengths = []
    for idx, item in enumerate(items):
        lengths.append(
            1 + max((lengths[k] for k in range(idx) if items[k] < item), default=0)
        )
    assert len(align(items, range(12))) == max(lengths)


def test_alignment_prefers_unique_items_over_longer_repeated_runs():
    assert align("x}}}", "}}}x") == [(0, 3)]
    assert align("pa}qb}r", "sa}tb}u") == [(1, 1), (2, 2), (4, 4), (5, 5)]


def test_removes_later_duplicate_blocks_but_keeps_isolated_short_lines(spark):
    rows = run_line_dedup(
        spark,
        [A, "Yes.", B, "No.", C, A],
        [OWN, "", f"  {A}\r", "", "Yes.", "Maybe.", "No.", ""],
        [C, "Moved.", B, "No.", "Twice.", B, D],
        [A, "Yes.", B, "No.", C, A],
        [A, "Mine.", D],
    )
    actual = [
        (row["text"].split("\n"), row["n_deleted_lines"], row["source_ids"])
        for row in rows
    ]
    assert actual == [
        ([A, "Yes.", B, "No.", C, A], 0, []),
        ([OWN, "", "Maybe.", "No.", ""], 3, [0]),
        (["Moved.", "Twice.", D], 4, [0]),
        ([""], 6, [0]),
        (["Mine."], 2, [2, 0]),
    ]


def test_long_documents_are_fully_aligned(spark):
    short = [str(n) for n in range(1025)]
    long = [f"{A} {n}" for n in range(700)]
    repetitive = TextGenerator().chance.choices("abcdefghij", k=50_000)
    texts = [
        short,
        short,
        long,
        long[::-1],
        [B] * 20_000,
        [B] * 30_000 + [OWN],
        repetitive,
        repetitive,
    ]
    deleted_counts = [row["n_deleted_lines"] for row in run_line_dedup(spark, *texts)]
    assert deleted_counts == [0, 1025, 0, 700, 0, 30_000, 0, 50_000]


def test_removes_duplicate_block_of_short_lines_first_seen_separately(spark):
    menu = ["Home", "About us", "Products", "Contact", "Imprint"]
    rows = run_line_dedup(spark, *([line] for line in menu), menu, menu)
    assert [row["n_deleted_lines"] for row in rows] == [0, 0, 0, 0, 0, 0, 5]


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, A),
        (1, A),
        (2, f"{A}\n{B}"),
        (2, f"{A}\n{B}"),
        (2, f"{B}\n{C}\n{A}"),
        (None, A),
    ]
    result_df = delete_common_blocks(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    expected = [(1, A), (1, A), (2, B), (2, B), (2, f"{B}\n{C}"), (None, A)]
    assert collect_tuples(result_df, "doc_id", "text") == expected


def brute_force_line_dedup(texts: list[str]) -> list[list[str]]:
    """Return each text's lines, excluding sufficiently long blocks seen in an earlier text."""
    seen, remaining = set(), []
    for text in texts:
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        blocks = {}
        for start in range(len(lines)):
            for end in range(
                start + 1, min(start + 2 * MIN_BLOCK_LENGTH, len(lines)) + 1
            ):
                if sum(map(len, lines[start:end])) >= MIN_BLOCK_LENGTH:
                    blocks[range(start, end)] = tuple(lines[start:end])
        deleted_indices = {
            idx for span, block in blocks.items() if block in seen for idx in span
        }
        seen.update(blocks.values())
        remaining.append(
            [line for idx, line in enumerate(lines) if idx not in deleted_indices]
        )
    return remaining


def get_remaining_lines(rows: list[dict]) -> list[list[str]]:
    return [
        [line.strip() for line in row["text"].split("\n") if line.strip()]
        for row in rows
    ]


def test_sample_dedup_matches_brute_force(spark, sample):
    expected = brute_force_line_dedup([row["text"] for row in read_sample_rows(sample)])
    assert (
        get_remaining_lines(collect_sorted(deduplicated_lines(spark, sample)))
        == expected
    )


def test_dedup_of_low_cardinality_lines_matches_brute_force(spark):
    rng = TextGenerator().chance
    lines = ["}", "end", "return;", "else:", "0123456789", A, B, ""]
    texts = [
        rng.choices(lines, [9, 9, 9, 9, 4, 1, 1, 2], k=n % 90) for n in range(0, 400, 7)
    ]
    assert get_remaining_lines(run_line_dedup(spark, *texts)) == brute_force_line_dedup(
        list(map("\n".join, texts))
    )


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    unique_texts = [TextGenerator(seed).text(8) for seed in range(10, 310)]
    rows = [
        (2, f"{A}\n{text}" if n % 2 else f"{text}\n{A}")
        for n, text in enumerate(unique_texts)
    ]
    docs = spark.createDataFrame([(1, A), *rows, *rows], "doc_id long, text string")
    actual = collect_tuples(
        delete_common_blocks(docs).where("doc_id = 2"), "text", "n_deleted_lines"
    )
    assert actual == sorted((text, 1) for text in unique_texts * 2)
