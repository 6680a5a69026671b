import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import TextGenerator, documents, collect_sorted, read_sample_rows
from tillhouse.llm import licence_texts, licences
from tillhouse.llm.queries import document_licences, read_table
from tillhouse.llm.words import PUNCTUATION_TABLE, Words

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}

# Notices that are not in the training data. Authors and products are fictional.
UNSEEN_NOTICES = {
    "Widgetry may be used and shared subject to the MIT licence.": "MIT",
    "# (c) Example Ltd. All rights reserved.\n# Use is governed by the Apache\n# License": "Apache",
    "Modify it under the terms of the GNU Lesser General\nPublic License, version 2.1.": "LGPL",
    "Photo by Ann Example (CC BY-SA 2.5)": "CC-BY-SA",
    "Shared under a Creative Commons Attribution 4.0 licence.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2024 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "He lost his pilot's license while at MIT.": "unknown",
    "The general public has rights.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, sample):
    training_df = licences.build_training_samples(
        read_table(spark, sample, "documents")
    )
    return licences.train_licence_model(training_df)


def test_sample_licence_families_match_notices(spark, sample):
    rows = collect_sorted(document_licences(spark, sample))
    for doc, row in zip(read_sample_rows(sample), rows, strict=True):
        text = " ".join(doc["text"].split())
        expected = [
            family for notice, family in SAMPLE_NOTICES.items() if notice in text
        ]
        assert row["licences"] == expected
    assert {row["licence"] for row in rows} == {*SAMPLE_NOTICES.values(), "unknown"}
    assert (
        sum(not notice["confirmed"] for row in rows for notice in row["notices"]) <= 10
    )


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    rows = collect_sorted(
        licences.scan_licences(documents(spark, list(UNSEEN_NOTICES)), model)
    )
    assert {row["text"]: row["licence"] for row in rows} == UNSEEN_NOTICES


def test_notices_report_line_ranges_and_require_template_confirmation(spark, model):
    docs = documents(
        spark, ["Intro.\n\nReleased under the\nMIT License.\nAll rights reserved."]
    )
    (row,) = collect_sorted(
        licences.scan_licences(docs, model, {"MIT": ["the Expat terms"]})
    )
    actual = [
        (n["first_line"], n["last_line"], n["family"], n["confirmed"])
        for n in row["notices"]
    ]
    assert actual == [(2, 3, "MIT", False), (4, 4, "proprietary", False)]
    assert (row["licence"], row["licences"]) == ("unknown", [])


def test_model_is_accurate_and_calibrated_on_unseen_paragraphs(model):
    prose = [TextGenerator(seed).text(1 + seed % 40) for seed in range(1000)]
    texts, labels = zip(
        *licence_texts.generate_labelled_paragraphs(prose, per_family=100, seed=9)
    )
    probs = model.probabilities(Words.of(pa.array(texts), PUNCTUATION_TABLE).hashes)
    is_correct = np.array(model.families)[probs.argmax(1)] == labels
    assert is_correct.mean() >= 0.98
    assert probs.max(1).mean() == pytest.approx(is_correct.mean(), abs=0.02)
    assert probs[:, 0].mean() == pytest.approx(
        labels.count("unknown") / len(labels), abs=0.02
    )


@pytest.mark.parametrize("rows", [[], [(None, "MIT"), ("a", None), ("", "MIT")]])
def test_model_without_valid_training_data_detects_no_licences(spark, rows):
    empty_model = licences.train_licence_model(
        spark.createDataFrame(rows, "text string, family string")
    )
    (row,) = collect_sorted(
        licences.scan_licences(documents(spark, ["MIT License"]), empty_model)
    )
    assert (row["licence"], row["notices"]) == ("unknown", [])
