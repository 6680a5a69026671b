import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import TextGenerator, documents, collect_sorted, read_sample_rows
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_tuples,
)
from tillhouse.llm import quality, sql
from tillhouse.llm.queries import quality_verdicts

TEXT_GENERATOR = TextGenerator()
PROSE = TEXT_GENERATOR.text(60) + "."

# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": TEXT_GENERATOR.text(19),
    "repeated_passages": f"{PROSE} {PROSE}",
    "symbol_heavy": PROSE.replace(" ", "# "),
    "odd_word_length": " ".join(word * 6 for word in PROSE.split()),
    "few_letters": " ".join(map(str, range(100, 160))),
    "stuttering": " ".join(f"{word} {word}" for word in PROSE.split()),
    "repeated_lines": "\n".join(
        f"{TEXT_GENERATOR.text(4)}\nkeep this one line" for _ in range(12)
    ),
    "shouting": PROSE.upper(),
    "garbled": PROSE.replace("a", "�"),
    "mostly_bullets": "\n".join(f"- {TEXT_GENERATOR.text(6)}." for _ in range(9)),
    "trailing_off": "\n".join(f"{TEXT_GENERATOR.text(6)}..." for _ in range(9)),
    "few_sentences": "\n".join(TEXT_GENERATOR.text(6) for _ in range(9)),
    "too_many_words": TEXT_GENERATOR.text(100_001) + ".",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    docs = documents(spark, [PROSE, *LOW_QUALITY_TEXTS.values()])
    quality.compute_quality_metrics(docs).drop("text").write.parquet(path)
    return spark.read.parquet(path)


def assert_base_metrics_match_sql(spark, data_dir):
    expected = run_sql(data_dir, sql.BASE_QUALITY_MEASURES)
    assert_same_rows(
        collect_rows(quality_verdicts(spark, data_dir).select(*expected[0])), expected
    )


def test_base_metrics_match_sql(spark, sample):
    assert_base_metrics_match_sql(spark, sample)


def test_base_metrics_match_sql_on_edge_cases(spark, tmp_path):
    rng = TextGenerator().chance
    edge_cases = [
        None,
        "",
        " \n\n\t",
        "a " * 8,
        "a " * 9,
        "a\r\na\na\n \n \n\x0b\n\x0b",
        "😀\xa0é <#>\x1c",
    ]
    random_texts = [
        "".join(rng.choices(["a ", "A\f", "a\n"], k=size)) for size in range(0, 120, 3)
    ]
    documents(spark, edge_cases + random_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_base_metrics_match_sql(spark, str(tmp_path))


def test_each_rule_sets_its_failure_bit_and_prose_passes(ledger):
    prose, *low_quality_rows = collect_sorted(
        quality.apply_policy(ledger, quality.PROSE_ONLY_POLICY)
    )
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    assert (prose["failure_bits"], prose["failed_rules"], prose["kept"]) == (
        0,
        [],
        True,
    )
    for bit, (rule, row) in enumerate(zip(LOW_QUALITY_TEXTS, low_quality_rows)):
        assert (
            row["failure_bits"] >> bit & 1
            and rule in row["failed_rules"]
            and not row["kept"]
        )


def test_ablation_matches_toggling_each_rule(ledger):
    rows = collect_rows(ledger)
    standard = quality.STANDARD_POLICY
    for ablation in collect_rows(quality.compute_rule_ablation(ledger)):
        variant = quality.QualityPolicy(
            "trial", tuple(set(standard.rules) ^ {ablation["rule"]})
        )
        affected_sizes = [
            row["n_words"]
            for row in rows
            if bool(row["failure_bits"] & standard.mask)
            != bool(row["failure_bits"] & variant.mask)
        ]
        assert (ablation["decided_documents"], ablation["decided_words"]) == (
            len(affected_sizes),
            sum(affected_sizes),
        )
        assert ablation["in_policy"] == (ablation["rule"] in standard.rules)
    assert quality.compute_rule_ablation(ledger.limit(0)).isEmpty()


def test_compares_policies_using_only_stored_metrics(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.STANDARD_POLICY
    ).drop("words")
    assert collect_tuples(comparison_df) == [
        (False, False, 2),
        (True, False, 7),
        (True, True, 5),
    ]


def test_standard_policy_matches_labels(spark, sample):
    verdicts = {
        row["doc_id"]: row for row in collect_rows(quality_verdicts(spark, sample))
    }
    label_matches = [
        verdicts[label["doc_id"]]["kept"] == label["quality"]
        for label in read_sample_rows(sample, "labels")
        if not verdicts[label["doc_id"]]["base_failed"]
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_quality_filter_tokenizes_once_without_python_udf_or_shuffle(spark, sample):
    filtered_df = quality_verdicts(spark, sample).where(col("kept"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
    assert plan.count(r"[^\p{Ll}\s]+") == 1
