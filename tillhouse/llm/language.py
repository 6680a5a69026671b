"""Language identification for documents that may mix languages.

A document is modelled as a sequence of short, monolingual segments. Byte n-grams give each segment
a likelihood under each language, and expectation-maximisation (EM) estimates the mixture weights
that best fit the document. An additional language is accepted only if it improves the
log-likelihood by more than a penalty. The mixture model follows Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (2014). Inference needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from tillhouse.llm.frames import (
    apply_arrow_batches,
    distributed_bincount,
    sanitise_text,
    with_fields,
)
from tillhouse.llm.words import SPACE, normalize_bytes, make_normalization_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SEGMENT_BYTES = 32

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_LETTERS_ONLY = make_normalization_table(
    "".join(sorted(set(map(chr, range(128))) - set(string.ascii_letters)))
)
_SHARED_WEIGHT = 0.01
_MIN_LIKELIHOOD = 1e-5
_EM_STEPS = 10


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams by language. Uses about 0.5 MB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (language, segment) likelihood matrix and the number of segments per text.

        Likelihoods are relative to each segment's most likely language.
        """
        buckets, bounds = _hash_ngrams(texts)
        segment_counts = np.maximum(np.diff(bounds) // SEGMENT_BYTES, 1)
        starts = np.repeat(bounds[:-1], segment_counts) + SEGMENT_BYTES * concat_ranges(
            0, segment_counts
        )
        log_likelihoods = np.stack(
            [
                np.add.reduceat(table.take(buckets).sum(0), starts)
                for table in self.log_probabilities
            ]
        )
        # Rescale because overlapping n-grams count each byte multiple times.
        log_ratios = (log_likelihoods - log_likelihoods.max(0)) / max(_NGRAM_ORDERS)
        return np.maximum(np.exp(log_ratios), _MIN_LIKELIHOOD), segment_counts


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from n-gram counts over the full `text` of every row with a `lang` label.

    Raises ValueError for more than `MAX_LANGUAGES` labels, to bound the model sent to each task.
    """
    training_df = labelled_df.dropna(subset=["lang", "text"]).select(
        col("lang").cast("string"), sanitise_text().alias("text")
    )
    labels = (
        training_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    languages = tuple(label for (label,) in labels)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang."
        )

    def compute_buckets(labels: pa.Array, texts: pa.Array) -> np.ndarray:
        buckets, bounds = _hash_ngrams(texts)
        language_ids = pc.index_in(labels, pa.array(languages, labels.type)).to_numpy()
        return (
            buckets + np.repeat(language_ids * _NUM_BUCKETS, np.diff(bounds))
        ).ravel()

    counts = distributed_bincount(
        training_df, compute_buckets, len(languages) * _NUM_BUCKETS
    ).reshape(-1, _NUM_BUCKETS)
    language_probs = counts / counts.sum(1, keepdims=True)
    # Interpolate with a shared background distribution so unseen n-grams favour no language.
    background_probs = (language_probs.sum(0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    smoothed_probs = (
        1 - _SHARED_WEIGHT
    ) * language_probs + _SHARED_WEIGHT * background_probs
    return LanguageModel(languages, np.log(smoothed_probs).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add each full text's `languages` with their shares, and the dominant one as `lang_pred`.

    `score` is the dominant language's share in the unconstrained mixture, so it is low for mixed
    or ambiguous texts. Each language incurs `penalty` nats plus half the log of the text's segment
    count. Ties are broken by language name. If the text is null or has no letters, or the model is
    empty, the result is `und` with score 0 and no languages. Only the `text` column is read.
    Existing columns with the same names as the outputs are replaced.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        mixtures = [[] for _ in range(len(texts))]
        scores = np.zeros(len(texts))
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, r"\pL")).to_numpy()
        if len(rows) and model.languages:
            shares, scores[rows] = select_languages(
                *model.likelihoods(texts.take(rows)), penalty
            )
            for row, row_shares in zip(rows, shares.T.tolist()):
                detected = [
                    pair for pair in zip(model.languages, row_shares) if pair[1] > 0
                ]
                mixtures[row] = sorted(detected, key=lambda pair: -pair[1])
        return (
            [mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures],
            scores,
            mixtures,
        )

    schema = "lang_pred string, score double, languages array<struct<lang string, share double>>"
    return with_fields(
        docs, apply_arrow_batches(predict_batch, schema, sanitise_text())
    )


def select_languages(
    likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's selected language shares and its dominant language's unconstrained share.

    Languages are added greedily in descending order of unconstrained share, for as long as the
    log-likelihood gain exceeds the penalty.
    """
    all_allowed = np.ones((len(likelihoods), len(segment_counts)), bool)
    unconstrained_shares, _ = fit_mixture(likelihoods, segment_counts, all_allowed)
    rank = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    min_gain = penalty + np.log(segment_counts) / 2

    selected_shares = np.zeros_like(unconstrained_shares)
    best_log_likelihood = np.full(len(segment_counts), -np.inf)
    active_rows = np.arange(len(segment_counts))
    for num_languages in range(1, len(likelihoods) + 1):
        shares, log_likelihood = fit_mixture(
            likelihoods,
            segment_counts[active_rows],
            rank[:, active_rows] < num_languages,
        )
        improved = (
            log_likelihood - min_gain[active_rows] > best_log_likelihood[active_rows]
        )
        likelihoods = likelihoods.compress(
            np.repeat(improved, segment_counts[active_rows]), axis=1
        )
        active_rows = active_rows[improved]
        if not len(active_rows):
            break
        selected_shares[:, active_rows], best_log_likelihood[active_rows] = (
            shares[:, improved],
            log_likelihood[improved],
        )
    return selected_shares, np.minimum(
        unconstrained_shares[selected_shares.argmax(0), np.arange(len(segment_counts))],
        1,
    )


def fit_mixture(
    likelihoods: np.ndarray, segment_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's `allowed` languages and return its shares and log-likelihood."""
    starts = sizes_to_offsets(segment_counts)[:-1]
    shares = (allowed / allowed.sum(0)).astype(np.float32)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
        expected_counts = np.add.reduceat(joint / joint.sum(0), starts, axis=1)
        shares = expected_counts / expected_counts.sum(0)
        shares[shares < 1e-12] = 0
    marginal = (likelihoods * np.repeat(shares, segment_counts, axis=1)).sum(0)
    return shares, np.add.reduceat(np.log(marginal), starts, dtype=np.float64)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by n-gram order and byte position, and the normalised texts' offsets."""
    letters = _normalise_letters(texts)
    padded = np.concatenate([letters.values, np.full(4, SPACE, np.uint8)])
    four_grams = np.ndarray(len(letters.values), "<u4", padded, strides=(1,)).copy()
    ngrams = np.stack(
        [four_grams & np.uint32(256**order - 1) for order in _NGRAM_ORDERS]
    )
    return ((ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)).astype(
        np.intp
    ), letters.bounds


def _normalise_letters(texts: pa.Array) -> RaggedArray:
    """Normalise texts to lower-case words separated by single spaces.

    Each text is padded with three leading spaces so that no n-gram contains letters from two texts.
    """
    content = normalize_bytes(pc.utf8_lower(texts), _LETTERS_ONLY, margin=3)
    in_word = content.values != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[content.bounds[:-1, None] + np.arange(3)] = True
    return content.where(keep_mask)
