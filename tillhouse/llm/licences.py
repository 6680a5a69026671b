"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression over word n-grams assigns each paragraph a licence family or
`unknown`. Its probabilities are calibrated on held-out paragraphs. A prediction is confirmed by
matching the paragraph against that family's templates. Scanning needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, xxhash64

from tillhouse.llm import licence_texts
from tillhouse.llm.arrays import GOLDEN_GAMMA, RaggedArray
from tillhouse.llm.frames import (
    apply_arrow_batches,
    sanitise_text,
    sample_by_hash,
    with_fields,
)
from tillhouse.llm.licence_texts import PROPRIETARY, UNKNOWN
from tillhouse.llm.words import PUNCTUATION_TABLE, Words

MAX_FEATURES = 8192
WRAPPED_LINE_BYTES = 100

_MAX_NGRAM_LENGTH = 3
_MIN_COUNT_DIFFERENCE = 5
_FILTER_BITS = 18
_EPOCHS = 12
_BATCH_ROWS = 64
_LEARNING_RATE = 0.5
_L1_PENALTY = 2e-6
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|right|permi[st]|public|proprietary|reproduc|commons|\bcc|gpl"
)


class Notice(NamedTuple):
    """A paragraph's zero-based, inclusive line range and its predicted licence family."""

    first_line: int
    last_line: int
    family: str
    probability: float
    template_match: float
    confirmed: bool


@dataclass(frozen=True)
class LicenceModel:
    """Classifier weights by n-gram and family. `ngrams` are sorted hashes; family 0 is `unknown`."""

    families: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def features(self, words: RaggedArray) -> RaggedArray:
        """Return the distinct vocabulary indices of the n-grams in each paragraph."""
        matches = []
        for length, hashes in enumerate(_hash_ngrams(words.values), 1):
            positions = np.flatnonzero(
                self._filter.take((hashes >> 64 - _FILTER_BITS).view(np.int64))
            )
            feature_ids = np.searchsorted(self.ngrams, hashes[positions]) % max(
                len(self.ngrams), 1
            )
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            in_bounds = positions + length <= words.bounds[rows + 1]
            is_matched = in_bounds & (self.ngrams[feature_ids] == hashes[positions])
            matches.append((rows * MAX_FEATURES + feature_ids)[is_matched])
        flat_indices = np.sort(np.concatenate(matches))
        rows, feature_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], MAX_FEATURES
        )
        return RaggedArray(
            feature_ids, np.searchsorted(rows, np.arange(len(words) + 1))
        )

    def scores(self, features: RaggedArray) -> np.ndarray:
        return (
            RaggedArray(self.weights.take(features.values, 0), features.bounds).sums()
            + self.bias
        )

    def probabilities(self, words: RaggedArray) -> np.ndarray:
        """Return a (paragraph, family) matrix of class probabilities."""
        return _softmax(self.scores(self.features(words)))

    @cached_property
    def _filter(self) -> np.ndarray:
        """Hash-prefix bitmap that rejects most out-of-vocabulary n-grams in a single lookup."""
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[self.ngrams >> 64 - _FILTER_BITS] = True
        return bitmap


def build_training_samples(docs: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Generate synthetic training samples for use when no hand-labelled data is available.

    Standard notices are augmented and mixed with at most `sample_size` document lines that contain
    no legal keywords. Those lines also serve as negative examples, labelled `unknown`.
    """
    sampled_df = sample_by_hash(docs.select(sanitise_text().alias("text")), sample_size)
    lines_df = sampled_df.select(explode(split("text", "\n")).alias("line")).distinct()
    prose_df = lines_df.where(
        F.length("line").between(1, 5000) & ~col("line").rlike(_LEGAL_KEYWORD_PATTERN)
    )
    prose = (
        prose_df.orderBy(xxhash64("line"))
        .limit(sample_size)
        .toArrow()["line"]
        .to_pylist()
    )
    columns = zip(*licence_texts.generate_labelled_paragraphs(prose))
    return docs.sparkSession.createDataFrame(
        pa.table(list(columns), ["text", "family"])
    )


def train_licence_model(samples: DataFrame, max_samples: int = 20_000) -> LicenceModel:
    """Train on up to `max_samples` distinct (`text`, `family`) rows, holding out 20% to calibrate."""
    table = sample_by_hash(
        samples.select("text", "family").dropna(), max_samples
    ).toArrow()
    families = (UNKNOWN, *sorted(set(table["family"].to_pylist()) - {UNKNOWN}))
    labels = pc.index_in(table["family"], pa.array(families)).to_numpy()
    texts = table["text"].combine_chunks()
    train_size = len(labels) - len(labels) // 5
    train_words = _words(texts[:train_size])
    calibration_words = _words(texts[train_size:])

    ngrams = _build_vocabulary(train_words, labels[:train_size] > 0)
    # Initialise the bias towards `unknown`, since a paragraph with no features is not a notice.
    bias = np.where(np.arange(len(families)) == 0, 8.0, 0.0)
    model = LicenceModel(families, ngrams, np.zeros((len(ngrams), len(families))), bias)
    model = _fit_weights(model, model.features(train_words), labels[:train_size])
    return _calibrate_model(
        model, model.features(calibration_words), labels[train_size:]
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_match: float = 0.8,
) -> DataFrame:
    """Add each full text's `notices`, their confirmed families as `licences`, and `licence`.

    A paragraph is a single line or a group of wrapped lines. It is a notice if the probability of
    `unknown` is below 0.5, and is confirmed if it contains at least a `min_match` fraction of the
    word bigrams in one of its family's `templates`. Other likely families are included only if
    confirmed.

    `licence` is the most probable confirmed family, with ties going to the first. `proprietary` is
    chosen only if no other family is confirmed. If none is confirmed, as for a null or empty text,
    it is `unknown`. Rows are processed independently, regardless of id. Existing columns with the
    same names as the outputs are replaced.
    """
    template_bigrams = {
        family: [_word_bigrams(_words(pa.array([text]))[0]) for text in texts]
        for family, texts in (templates or licence_texts.build_templates()).items()
    }

    def match_templates(words: np.ndarray, probs: np.ndarray) -> list[tuple]:
        paragraph_ngrams = _word_bigrams(words) | set(words.tolist())
        results = []
        for family_id in 1 + np.argsort(-probs[1:], kind="stable"):
            if results and probs[family_id] < 0.01:
                break
            family = model.families[family_id]
            match_score = max(
                (
                    len(paragraph_ngrams & bigrams) / len(bigrams)
                    for bigrams in template_bigrams.get(family, ())
                ),
                default=0,
            )
            if match_score >= min_match or not results:
                results.append(
                    (family, probs[family_id], match_score, match_score >= min_match)
                )
        return results

    def scan_batch(texts: pa.Array) -> tuple:
        lines = pc.split_pattern(texts, "\n")
        line_bounds = lines.offsets.to_numpy()
        words, paragraph_bounds = _split_paragraphs(lines)
        probs = model.probabilities(words)
        notices = [[] for _ in range(len(texts))]
        for paragraph_idx in np.flatnonzero((probs[:, 0] < 0.5) & (words.sizes() > 0)):
            row = (
                np.searchsorted(line_bounds, paragraph_bounds[paragraph_idx], "right")
                - 1
            )
            start, end = (
                paragraph_bounds[paragraph_idx : paragraph_idx + 2] - line_bounds[row]
            )
            notices[row] += [
                Notice(start, end - 1, *result)
                for result in match_templates(
                    words[paragraph_idx], probs[paragraph_idx]
                )
            ]
        families = [
            sorted({notice.family for notice in doc_notices if notice.confirmed})
            for doc_notices in notices
        ]
        return list(map(_select_primary_family, notices)), families, notices

    notice_schema = (
        "first_line long, last_line long, family string, "
        "probability double, template_match double, confirmed boolean"
    )
    schema = f"licence string, licences array<string>, notices array<struct<{notice_schema}>>"
    return with_fields(docs, apply_arrow_batches(scan_batch, schema, sanitise_text()))


def _select_primary_family(notices: list[Notice]) -> str:
    confirmed = [notice for notice in notices if notice.confirmed]
    if not confirmed:
        return UNKNOWN
    return max(
        confirmed, key=lambda notice: (notice.family != PROPRIETARY, notice.probability)
    ).family


def _split_paragraphs(lines: pa.ListArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each paragraph's word hashes and the paragraph boundaries as line offsets.

    A short line without sentence-ending punctuation is treated as wrapped and merged with the next
    line, unless that line has no words.
    """
    flat_lines = lines.flatten()
    words = _words(flat_lines)
    has_words = words.sizes() > 0
    is_wrapped = has_words & (
        pc.binary_length(flat_lines).to_numpy() <= WRAPPED_LINE_BYTES
    )
    is_wrapped[is_wrapped] = ~pc.match_substring_regex(
        flat_lines.filter(is_wrapped), r"[.!?]\s*$"
    ).to_numpy(False)
    is_boundary = np.ones(len(flat_lines) + 1, bool)
    is_boundary[1:-1] = ~(is_wrapped[:-1] & has_words[1:])
    is_boundary[lines.offsets.to_numpy()] = True
    paragraph_bounds = np.flatnonzero(is_boundary)
    return RaggedArray(words.values, words.bounds[paragraph_bounds]), paragraph_bounds


def _words(texts: pa.Array) -> RaggedArray:
    return Words.of(texts, PUNCTUATION_TABLE).hashes


def _word_bigrams(words: np.ndarray) -> set:
    """Return the set of word bigrams, falling back to the unigram for a single word."""
    return set(pairwise(words.tolist())) or set(words.tolist())


def _hash_ngrams(words: np.ndarray) -> list[np.ndarray]:
    """Return one array of hashes per n-gram length, indexed by starting word position."""
    hashes = [words]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append(hashes[-1][:-1] * GOLDEN_GAMMA + words[length:])
    return hashes


def _build_vocabulary(words: RaggedArray, is_notice: np.ndarray) -> np.ndarray:
    """Select the top n-grams by count in notices minus count in other paragraphs."""
    signs = np.repeat(np.where(is_notice, 1, -1), words.sizes())
    paragraph_ids = words.owners()
    ngrams = []
    ngram_signs = []
    for length, hashes in enumerate(_hash_ngrams(words.values), 1):
        valid_positions = np.flatnonzero(
            paragraph_ids[: len(hashes)] == paragraph_ids[length - 1 :]
        )
        ngrams.append(hashes[valid_positions])
        ngram_signs.append(signs[valid_positions])
    unique_ngrams, inverse_indices = np.unique(
        np.concatenate(ngrams), return_inverse=True
    )
    count_diffs = np.bincount(inverse_indices, np.concatenate(ngram_signs))
    top_indices = np.argsort(-count_diffs, kind="stable")[:MAX_FEATURES]
    return np.sort(
        unique_ngrams[top_indices[count_diffs[top_indices] >= _MIN_COUNT_DIFFERENCE]]
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(1, keepdims=True))
    return exp_scores / exp_scores.sum(1, keepdims=True)


def _fit_weights(
    model: LicenceModel, features: RaggedArray, labels: np.ndarray
) -> LicenceModel:
    """Fit with mini-batch AdaGrad and L1 regularisation, treating the bias as a constant feature."""
    weights = np.vstack([model.weights, model.bias])
    squared_grad_sums = np.full_like(weights, 1e-4)
    batches = []
    for start in range(0, len(labels), _BATCH_ROWS):
        bounds = features.bounds[start : start + _BATCH_ROWS + 1]
        feature_ids, columns = np.unique(
            features.values[bounds[0] : bounds[-1]], return_inverse=True
        )
        feature_matrix = np.zeros((len(bounds) - 1, len(feature_ids) + 1), bool)
        feature_matrix[RaggedArray(columns, bounds - bounds[0]).owners(), columns] = (
            feature_matrix[:, -1]
        ) = True
        batches.append(
            (
                np.append(feature_ids, -1),
                feature_matrix,
                labels[start : start + _BATCH_ROWS],
            )
        )

    for feature_ids, feature_matrix, batch_labels in batches * _EPOCHS:
        errors = _softmax(feature_matrix @ weights[feature_ids])
        errors[np.arange(len(batch_labels)), batch_labels] -= 1
        gradient = feature_matrix.T @ errors / _BATCH_ROWS
        squared_grad_sums[feature_ids] += gradient**2
        learning_rates = _LEARNING_RATE / np.sqrt(squared_grad_sums[feature_ids])
        updated_weights = weights[feature_ids] - learning_rates * gradient
        weights[feature_ids] = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - learning_rates * _L1_PENALTY, 0
        )
    return replace(model, weights=weights[:-1].astype(np.float32), bias=weights[-1])


def _calibrate_model(
    model: LicenceModel, features: RaggedArray, labels: np.ndarray
) -> LicenceModel:
    """Grid-search a score scale and an `unknown` bias shift to minimise held-out log loss."""
    scores = model.scores(features)
    is_unknown = np.arange(len(model.families)) == 0

    def compute_loss(params: tuple[float, float]) -> float:
        scale, shift = params
        label_probs = _softmax(scale * scores + shift * is_unknown)[
            np.arange(len(labels)), labels
        ]
        # Weak regularisation towards scale 1 and shift 0 breaks ties when the data is inconclusive.
        return -np.log(label_probs + 1e-12).sum() + np.log(scale) ** 2 + shift**2 / 10

    scale, shift = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=compute_loss
    )
    weights = (scale * model.weights).astype(np.float32)
    return replace(model, weights=weights, bias=scale * model.bias + shift * is_unknown)
