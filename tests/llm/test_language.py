import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import TextGenerator, documents, collect_sorted, read_sample_rows
from tillhouse.llm import language
from tillhouse.llm.queries import document_languages, read_table

# Three synthetic languages.
TEXT_GENERATORS = {
    "aa": TextGenerator(1),
    "bb": TextGenerator(2, "sch ung ech tz ör ein ft äg".split()),
    "cc": TextGenerator(3, "да не ко ли ст во ра".split()),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, generator.text(3000)) for lang, generator in TEXT_GENERATORS.items()]
    rows += [(None, "text"), ("dd", None)]
    return language.train_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def predictions(spark, sample):
    return collect_sorted(document_languages(spark, sample))


def test_identifies_language_of_held_out_documents(sample, predictions):
    is_correct = []
    for doc, row in zip(read_sample_rows(sample), predictions, strict=True):
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
        is_correct += [doc["lang"] == row["lang_pred"]] * row["held_out"]
    assert np.mean(is_correct) >= 0.98


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample, predictions, tmp_path
):
    held_out_ids = [row["doc_id"] for row in predictions if row["held_out"]]
    corrupted_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs = (
        read_table(spark, sample, "documents")
        .withColumn("lang", corrupted_lang)
        .repartition(5)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(document_languages(spark, str(tmp_path)))
    assert [row["lang_pred"] for row in actual] == [
        row["lang_pred"] for row in predictions
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        [row["score"] for row in predictions]
    )


def test_mixed_text_reports_correct_languages_and_shares(spark, model):
    mixtures = [{"bb": 300}, {"aa": 300, "bb": 100}, {"cc": 400, "aa": 200, "bb": 60}]
    parts = [
        {lang: TEXT_GENERATORS[lang].text(size) for lang, size in mix.items()}
        for mix in mixtures
    ]
    docs = documents(spark, [" ".join(texts.values()).upper() for texts in parts])
    for texts, row in zip(
        parts, collect_sorted(language.identify_languages(docs, model))
    ):
        sizes = np.array([len(text.encode()) for text in texts.values()])
        assert [detected["lang"] for detected in row["languages"]] == list(texts)
        shares = [detected["share"] for detected in row["languages"]]
        assert shares == pytest.approx(sizes / sizes.sum(), abs=0.03)


def test_isolated_foreign_words_do_not_add_a_language(spark, model):
    text = f"{TEXT_GENERATORS['aa'].text(200)} {TEXT_GENERATORS['bb'].text(2)} {TEXT_GENERATORS['aa'].text(200)}"
    (row,) = collect_sorted(
        language.identify_languages(documents(spark, [text]), model)
    )
    assert row["languages"] == [{"lang": "aa", "share": 1.0}]


def test_em_shares_match_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 500), np.float32) ** np.array(
        [[6], [9]]
    )
    shares, log_likelihood = language.fit_mixture(
        likelihoods, np.array([500]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0.01, 0.99, 99)
    grid_scores = [
        np.log(np.array([share, 1 - share]) @ likelihoods).sum() for share in grid
    ]
    assert shares[0, 0] == pytest.approx(grid[np.argmax(grid_scores)], abs=0.01)
    assert log_likelihood[0] == pytest.approx(max(grid_scores), abs=0.05)


def test_returns_undetermined_for_text_without_letters_or_empty_model(spark, model):
    docs = documents(spark, [None, "", "12 + ½ = €😀", "漢"])
    empty_model = language.train_language_model(docs.withColumn("lang", lit(None)))
    trained_rows, untrained_rows = (
        collect_sorted(language.identify_languages(docs, m))
        for m in (model, empty_model)
    )
    assert (
        model.languages == ("aa", "bb", "cc")
        and trained_rows[3]["lang_pred"] in model.languages
    )
    for row in trained_rows[:3] + untrained_rows:
        assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="more than 256"):
        language.train_language_model(
            spark.range(300).selectExpr("id AS lang", "'a' AS text")
        )
