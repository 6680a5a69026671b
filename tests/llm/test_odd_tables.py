"""Tests of every operator and pipeline stage on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from tests.llm.corpus import TextGenerator, documents, make_text_table
from tests.support.compare import collect_rows
from tillhouse.llm import (
    byte_bpe,
    decontamination,
    language,
    licences,
    line_dedup,
    main_text,
    near_dedup,
    passage_dedup,
    quality,
    secret_scan,
)

PROSE = TextGenerator(1).text(80) + "."
LONG = TextGenerator(2).text(150_000) + "."
ROWS = [(1, None), (2, ""), (3, " \n"), (4, PROSE), (4, PROSE), (None, PROSE)]
ROWS += [(5, LONG), (6, "x" * 300_000)]
CONFLICTING_COLUMNS = """
    fields evidence rest row digest sketch bucket count source_id start end one other root summary
    place leaks n_words KEPT score notices secrets passages n_deleted_lines token_ids a.b
""".split()


def with_licences(docs):
    model = licences.train_licence_model(licences.build_training_samples(docs))
    return licences.scan_licences(docs, model)


def with_secrets(docs):
    model = secret_scan.train_secret_model(secret_scan.generate_training_samples(docs))
    return secret_scan.find_secrets(docs, model)


def with_leaks(docs):
    return decontamination.find_leaks(
        docs, documents(docs.sparkSession, [PROSE, None], "item_id")
    )


# Operator name -> (operator, expected output values for a null text).
OPERATORS = {
    "licences": (with_licences, {"licence": "unknown", "licences": [], "notices": []}),
    "secrets": (with_secrets, {"secrets": [], "redacted_text": ""}),
    "language": (
        lambda df: language.identify_languages(df, language.train_language_model(df)),
        {"lang_pred": "und", "score": 0, "languages": []},
    ),
    "passages": (
        passage_dedup.remove_repeated_passages,
        {"n_removed_words": 0, "passages": []},
    ),
    "quality": (
        lambda df: quality.apply_policy(quality.compute_quality_metrics(df)),
        {
            "n_words": 0,
            "word_chars": 0,
            "failed_rules": ["too_few_words"],
            "kept": False,
        },
    ),
    "leaks": (with_leaks, {"leaks": [], "contaminated": False}),
    "lines": (
        line_dedup.delete_common_blocks,
        {"n_deleted_lines": 0, "source_ids": []},
    ),
    "pages": (
        lambda df: main_text.extract_main_text(df.withColumn("html", col("text"))),
        {"text": "", "n_chars": 0},
    ),
    "tokens": (
        lambda df: byte_bpe.encode_and_decode(df, byte_bpe.ByteBpe.from_ranks()),
        {"token_ids": [], "n_tokens": 0, "decoded": b""},
    ),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd(spark):
    extra_columns = {
        "lang": expr("if(doc_id = 4, 'aa', NULL)"),
        "n_chars": lit(None).cast("long"),
    }
    docs = (
        spark.createDataFrame(ROWS, "doc_id long, text string")
        .coalesce(2)
        .withColumns(extra_columns)
    )
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def results(spark, odd, tmp_path_factory):
    """Run jobs concurrently, yielding futures for the edge-case and empty inputs by job name."""
    data_dir = tmp_path_factory.mktemp("odd")
    pq.write_table(
        make_text_table([LONG[-300:], None], "item_id"), data_dir / "benchmark.parquet"
    )
    jobs = {name: job for name, (job, _) in OPERATORS.items()}
    jobs |= {
        name: lambda df, fn=stage: fn(spark, df, str(data_dir))
        for name, stage in STAGES.items()
    }
    jobs["groups"] = near_dedup.near_duplicate_groups
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: [
                pool.submit(lambda fn, df: collect_rows(fn(df)), job, df)
                for df in (odd, odd.limit(0))
            ]
            for name, job in jobs.items()
        }


def get_sorted_ids(rows: list[dict]) -> list[int]:
    return sorted(row["doc_id"] or 0 for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(results, name):
    rows = results[name][0].result()
    null_defaults = OPERATORS[name][1]
    assert get_sorted_ids(rows) == [0, 1, 2, 3, 4, 4, 5, 6]
    (null_row,), (first, duplicate) = (
        [row for row in rows if row["doc_id"] == n] for n in (1, 4)
    )
    assert null_row | null_defaults == null_row and first == duplicate
    assert all(
        null_row[column] == column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in null_defaults
    )
    assert "text" in null_defaults or {
        (row["doc_id"], row["text"]) for row in rows
    } == set(ROWS)


def test_near_duplicate_groups_handles_edge_case_rows(results):
    groups = {
        row.pop("doc_id"): tuple(row.values()) for row in results["groups"][0].result()
    }
    assert all(groups[doc_id] == (0, doc_id, True) for doc_id in (1, 2, 3))
    assert (groups[4], groups[None], groups[6]) == (
        (76, 4, True),
        (76, None, True),
        (1, 6, True),
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [0, 4, 4, 5]),
        ("line_dedup", [0, 1, 2, 3, 4, 4, 5, 6]),
        ("near_dedup", [0, 1, 2, 3, 4, 5, 6]),
        ("decontamination", [0, 1, 2, 3, 4, 4, 6]),
    ],
)
def test_stage_returns_retained_rows_unchanged(results, odd, stage, kept):
    rows = results[stage][0].result()
    input_rows = collect_rows(odd)
    assert get_sorted_ids(rows) == kept
    assert all(list(row) == odd.columns and row in input_rows for row in rows)


def test_byte_bpe_stage_round_trips_edge_case_rows(results):
    assert [row["decodes_to_text"] for row in results["byte_bpe"][0].result()] == [
        True
    ] * len(ROWS)


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES, "groups"])
def test_empty_input_produces_empty_output(results, name):
    assert results[name][1].result() == []


def test_concurrent_operators_leave_session_config_unchanged(spark, results):
    wait(future for futures in results.values() for future in futures)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
