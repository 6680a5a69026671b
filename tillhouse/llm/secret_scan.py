"""Secret detection using three fixed patterns, plus two Markov models for other key formats.

One character-level model is trained on random strings and the other on ordinary identifiers. A long
token is a secret if the log-likelihood ratio strongly favours the first. Unlike entropy, this
distinguishes `parseHttpResponse2Json` from a key of the same length. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    split,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.frames import (
    apply_arrow_batches,
    distributed_bincount,
    sanitise_text,
    sample_by_hash,
    with_fields,
)
from tillhouse.llm.words import normalize_bytes


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. The value (last group) must be at least `shortest` long."""

    kind: str
    pattern: str
    shortest: int


FIXED_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 18),
    SecretPattern("hex", r"([0-9a-f]{16,})", 16),
)
LONG_TOKEN_PATTERN = SecretPattern("random", r"([A-Za-z0-9+/_-]{16,}={0,2})", 16)

# Common source code words, so the model learns code identifiers even from a prose-only corpus.
CODE_WORDS = """
    abstract access account adapter address application array async attribute authorization backup
    base binary block buffer builder button byte cache callback change check class client column
    command config connection container content context controller convert count create current
    customer data database default delete dependency description device directory display document
    download element email engine error event exception execute export factory field file filter
    format framework function get global group handler header helper http image implementation
    import index input instance interface item java job json key language layout length library
    listener load local lock manager mapping maximum memory message method model module name network
    node number object offset option output package parameter parse path payment platform policy
    process product project property provider proxy public query queue read record release request
    resource response result schema search security server service session set settings size socket
    source status storage stream string support system table task template test thread timeout
    transaction type update url user utils validate value version view widget window worker write
    xml
""".split()

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_NUM_SYMBOLS = len(_ALPHABET) + 1
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_PRIOR_WEIGHT = 40.0
_MAX_LOG_RATIO_PER_CHAR = 3.0


@dataclass(frozen=True)
class SecretModel:
    """Random vs. ordinary log-likelihood ratio (nats) of each character given the previous two."""

    log_ratios: np.ndarray

    def score(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio; positive means more likely random."""
        trigrams = _encode_trigrams(tokens)
        return RaggedArray(self.log_ratios[trigrams.values], trigrams.bounds).sums()


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both second-order Markov models on all rows with non-null `token` and `is_random`."""

    def compute_bin_indices(tokens: pa.Array, is_random: pa.Array) -> np.ndarray:
        trigrams = _encode_trigrams(tokens)
        return trigrams.values + _NUM_SYMBOLS**3 * np.repeat(
            is_random.to_numpy(), trigrams.sizes()
        )

    labelled = samples.select("token", col("is_random").cast("long")).dropna()
    counts = distributed_bincount(
        labelled, compute_bin_indices, 2 * _NUM_SYMBOLS**3
    ).reshape(2, *[_NUM_SYMBOLS] * 3)
    ordinary, random = map(_smoothed_log_probabilities, counts)
    # Clip the ratios so that a single rare character cannot dominate the score.
    limit = _MAX_LOG_RATIO_PER_CHAR
    return SecretModel(
        np.clip(random - ordinary, -limit, limit).astype(np.float32).ravel()
    )


def generate_training_samples(
    docs: DataFrame, sample_size: int = 300, samples_per_encoding: int = 4000
) -> DataFrame:
    """Generate synthetic training samples for use when no hand-labelled data is available.

    Produces `samples_per_encoding` random strings in each common encoding. Identifiers are built in
    common naming styles from `CODE_WORDS` and from the words of at most `sample_size` documents.
    """
    spark = docs.sparkSession
    texts = sample_by_hash(docs.select(sanitise_text().alias("text")), sample_size)
    phrases = regexp_extract_all("text", lit(r"\b[A-Za-z]++(?: [A-Za-z]++){2}"), 0)
    prose_df = texts.select(explode(phrases).alias("phrase"))
    word_indices = (pmod(xxhash64("id", lit(i)), len(CODE_WORDS)) for i in range(3))
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    code_df = spark.range(8 * samples_per_encoding, numPartitions=1).select(
        concat_ws(" ", *(vocabulary[index] for index in word_indices)).alias("phrase")
    )
    return _generate_identifiers(prose_df.union(code_df)).union(
        _generate_random_strings(spark, samples_per_encoding)
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 10.0,
    per_char_threshold: float = 0.4,
) -> DataFrame:
    """Scan each full text and add `secrets`, sorted by start offset, and `redacted_text`.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points. Its value is the part
    that is redacted: it begins at `value_start` (after the name, in an assignment) and is scored as
    `log_ratio`. Matches of `FIXED_PATTERNS` are always reported, even if kinds overlap, with ties
    broken by pattern order. Any other long token is reported as `random` if its ratio reaches
    `threshold` in total and `per_char_threshold` per character.

    A null or empty text has no secrets. Rows are scanned independently, regardless of id. Existing
    columns with the same names as the output columns are overwritten.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        strings = texts.to_pylist()
        fixed = [[] for _ in strings]
        random = [[] for _ in strings]
        for secret_pattern in FIXED_PATTERNS:
            for row, secret in _find_matches(secret_pattern, texts, strings, model):
                fixed[row].append(secret)
        for row, secret in _find_matches(LONG_TOKEN_PATTERN, texts, strings, model):
            if secret.log_ratio >= max(
                threshold, per_char_threshold * (secret.end - secret.start)
            ):
                random[row].append(secret)
        secrets = list(map(_merge_matches, fixed, random))
        return secrets, list(map(_redact, strings, secrets))

    secret_type = (
        "struct<kind string, start long, value_start long, end long, log_ratio double>"
    )
    schema = f"secrets array<{secret_type}>, redacted_text string"
    scanned_df = with_fields(
        docs, apply_arrow_batches(scan_batch, schema, sanitise_text())
    )
    return scanned_df.withColumn(
        "redacted_text", coalesce("redacted_text", sanitise_text())
    )


class _Secret(NamedTuple):
    kind: str
    start: int
    value_start: int
    end: int
    log_ratio: float


def _find_matches(
    secret_pattern: SecretPattern,
    texts: pa.Array,
    strings: list[str],
    model: SecretModel,
) -> Iterator[tuple[int, _Secret]]:
    """Prefilter texts with Arrow's much faster regex engine, then locate the matches in Python."""
    regex = re.compile(secret_pattern.pattern, re.ASCII)
    spans = [
        (row, match.start(), *match.span(regex.groups))
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, secret_pattern.pattern)
        ).to_pylist()
        for match in regex.finditer(strings[row])
        if len(match[regex.groups]) >= secret_pattern.shortest
    ]
    tokens = pa.array(
        [strings[row][start:end] for row, _, start, end in spans], pa.string()
    )
    for (row, *offsets), ratio in zip(spans, model.score(tokens).tolist()):
        yield row, _Secret(secret_pattern.kind, *offsets, ratio)


def _merge_matches(fixed: list[_Secret], random: list[_Secret]) -> list[_Secret]:
    """Return all fixed-pattern matches plus the random tokens not contained in any of them."""
    fixed = sorted(fixed, key=lambda secret: secret.start)
    starts = [secret.start for secret in fixed]
    max_ends = list(accumulate((secret.end for secret in fixed), max, initial=0))
    uncovered = [
        token
        for token in random
        if max_ends[bisect_right(starts, token.start)] < token.end
    ]
    return sorted(fixed + uncovered, key=lambda secret: secret.start)


def _redact(text: str, secrets: list[_Secret]) -> str | None:
    """Redact secret values. Return None if there are none, to avoid sending the text to the JVM."""
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], "[SECRET]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if secrets else None


def _encode_trigrams(tokens: pa.Array) -> RaggedArray:
    """Encode each character and the previous two as one integer; symbol 0 is padding."""
    symbols = normalize_bytes(tokens, _BYTE_TO_SYMBOL, margin=2)
    codes = symbols.values.astype(np.int64)
    trigrams = (
        np.roll(codes, 2) * _NUM_SYMBOLS + np.roll(codes, 1)
    ) * _NUM_SYMBOLS + codes
    return RaggedArray(trigrams, symbols.bounds).where(codes > 0)


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smooth each n-gram order towards the next lower one, and unigrams towards a uniform prior."""
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for ngram_counts in (counts.sum((0, 1)), counts.sum(0), counts):
        probs = (ngram_counts + _PRIOR_WEIGHT * probs) / (
            ngram_counts.sum(-1, keepdims=True) + _PRIOR_WEIGHT
        )
    return np.log(probs)


def _generate_identifiers(phrases: DataFrame) -> DataFrame:
    number = (
        "pmod(xxhash64(phrase, 1), bigint(pow(10, 1 + pmod(xxhash64(phrase, 2), 4))))"
    )
    day = "date_add(date '1990-01-01', int(pmod(xxhash64(phrase, 3), 20000)))"
    styles = (
        "replace(phrase, ' ')",
        "replace(initcap(phrase), ' ')",
        "concat(left(phrase, 1), substr(replace(initcap(phrase), ' '), 2))",
        f"concat(replace(initcap(phrase), ' '), {number}, initcap(split(phrase, ' ')[1]))",
        "replace(phrase, ' ', '_')",
        "replace(upper(phrase), ' ', '_')",
        "replace(upper(phrase), ' ')",
        "replace(initcap(phrase), ' ', '-')",
        f"concat(replace(phrase, ' ', '-'), '-', {number})",
        f"concat('/', replace(phrase, ' ', '/'), '/v', {number})",
        f"concat(replace(initcap(phrase), ' ', '_'), '_', {day})",
        "string(xxhash64(phrase, 4))",
        "repeat(substr('-_/+0xXA', int(1 + pmod(xxhash64(phrase, 5), 8)), 1), 8)",
    )
    style = f"int(1 + pmod(xxhash64(phrase), {len(styles)}))"
    return phrases.selectExpr(
        f"elt({style}, {', '.join(styles)}) AS token", "false AS is_random"
    )


def _generate_random_strings(
    spark: SparkSession, samples_per_encoding: int
) -> DataFrame:
    encodings = (
        "digits",
        "upper(digits)",
        "letters",
        "translate(letters, '+/', '-_')",
        "translate(letters, '+/', '')",
        "upper(translate(letters, '+/', ''))",
        "lower(translate(letters, '+/', ''))",
    )
    encoded = f"elt(int(1 + id % {len(encodings)}), {', '.join(encodings)})"
    return (
        spark.range(samples_per_encoding * len(encodings), numPartitions=1)
        .selectExpr("id", "sha2(string(id), 384) AS digits")
        .selectExpr("*", "base64(unhex(digits)) AS letters")
        .selectExpr(f"left({encoded}, int(16 + id % 41)) AS token", "true AS is_random")
    )
