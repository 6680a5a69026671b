"""Detect benchmark contamination in training documents, including lightly edited items.

A sliding window of roughly an item's size moves over each document one word at a time. A window is
a candidate if its SimHash is within a Hamming radius of one of the item's windows. A candidate is
a leak if that region of the document contains a large enough weighted fraction of the item's
shingles. Shingles shared by many items are down-weighted, so benchmark boilerplate does not cause
false positives.

The benchmark is shipped to the executors in blocks of bounded size. With a single block, which
holds several thousand items, the documents are scanned once and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    md5,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.frames import (
    apply_arrow_batches,
    stored,
    sanitise_text,
    unique_column_name,
    with_fields,
)
from tillhouse.llm.simhash import HammingIndex, BitVotes
from tillhouse.llm.words import PUNCTUATION_TABLE, SHINGLE_WORDS, Words, shingles
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ranking import rank_with_running_total
from tillhouse.scratch import Scratch

_LEAKS_TYPE = "array<struct<item_id long, similarity double>>"
_BATCH_WORDS = 8192
_SHORT_WORD_BYTES = 3
_NON_ASCII_PUNCTUATION = r"[^\P{P}\x00-\x7F]"


@dataclass(frozen=True)
class LeakConfig:
    """Leak detection settings. `block_words` bounds task memory and does not affect the result.

    Items with fewer than `shortest_item` words are skipped because they can match by chance.
    """

    shingle_words: int = SHINGLE_WORDS
    similarity: float = 0.8
    radius: int = 7
    shortest_item: int = SHINGLE_WORDS
    block_words: int = 500_000

    def window_size(self, item_words: int) -> int:
        """Return the item's minimum leak length in words, rounded down to a size bucket.

        Bucketing lets items share computation. Sizes are odd so that SimHash votes never tie.
        """
        overlap = self.shingle_words - 1
        min_leak_words = min(
            item_words, ceil(self.similarity * (item_words - overlap)) + overlap
        )
        size = 1
        while (next_size := max(size + 2, size * 4 // 3 | 1)) <= min_leak_words:
            size = next_size
        return size


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Scan each full text and add its `leaks`, sorted by `item_id`, and a `contaminated` flag.

    `benchmark` needs an integer `item_id` and a `text` column. Matching ignores case, punctuation,
    line breaks and Unicode normalisation form, in any script. A leak's `similarity` is the weighted
    fraction of the item's shingles found in one region. A null or empty text, or an empty
    benchmark, yields no leaks; duplicate items count once. Rows are processed independently,
    regardless of id. Existing columns with the same names as the outputs are replaced.
    """
    with Scratch(docs.sparkSession) as scratch:
        items_df = stored(scratch, _compute_item_weights(benchmark, config))
        total_words = items_df.agg(F.sum("n_words")).first()[0] or 0
        if total_words <= config.block_words:
            result_df = with_fields(
                docs,
                _BenchmarkBlock(items_df.toArrow(), config).leaks_of(sanitise_text()),
            )
        else:
            result_df = _find_leaks_by_block(docs, items_df, total_words, config)
    return result_df.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


class _WindowIndex(NamedTuple):
    """Fingerprint index for item windows of one size, with each window's item and word offset."""

    size: int
    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


class _BenchmarkBlock:
    """A block of benchmark items. Its index is built lazily on the executors."""

    def __init__(self, items: pa.Table, config: LeakConfig):
        def to_ragged(column: str, dtype: type) -> RaggedArray:
            return RaggedArray.from_arrow(items[column].combine_chunks(), dtype)

        self._rule = config
        self._ids = items["item_id"].to_pylist()
        self._words = to_ragged("words", np.uint64)
        self._heavy = to_ragged("heavy", bool)
        self._shingles = to_ragged("shingles", np.int64)
        self._weights = to_ragged("weights", np.float64)

    def leaks_of(self, text: Column) -> Column:
        return apply_arrow_batches(
            lambda texts: [self._leaks(texts)], f"leaks {_LEAKS_TYPE}", text
        )

    def _leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words, is_full_weight = _extract_features(texts)
        doc_shingles = shingles(words, self._rule.shingle_words)
        best_scores = defaultdict(float)
        for row, item, start in set(self._candidates(words, is_full_weight.values)):
            if best_scores[row, item] < 1:
                length = len(self._words[item])
                region_shingles = doc_shingles[row][
                    max(start - length // 4, 0) : start + length + length // 4
                ]
                best_scores[row, item] = max(
                    best_scores[row, item],
                    self._similarity(item, region_shingles.view(np.int64)),
                )
        leaks = [[] for _ in range(len(texts))]
        for (row, item), similarity in best_scores.items():
            if similarity >= self._rule.similarity:
                leaks[row].append((self._ids[item], similarity))
        return leaks

    def _similarity(self, item: int, region_shingles: np.ndarray) -> float:
        item_shingles = self._shingles[item]
        weights = self._weights[item]
        positions = np.searchsorted(item_shingles, region_shingles) % len(item_shingles)
        is_matched = np.zeros(len(item_shingles), bool)
        is_matched[positions[item_shingles[positions] == region_shingles]] = True
        return round(float(weights[is_matched].sum() / weights.sum()), 9)

    def _candidates(
        self, words: RaggedArray, is_full_weight: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, starting word offset) for each candidate match."""
        max_window = max((windows.size for windows in self._windows), default=1)
        step = max(_BATCH_WORDS, max_window)
        for batch_start in range(0, len(words.values), step):
            batch_slice = slice(batch_start, batch_start + step + max_window - 1)
            votes = BitVotes(
                words.values[batch_slice], is_full_weight[batch_slice], max_window
            )
            for windows in self._windows:
                positions, matches = windows.index.search(
                    votes.fingerprints(windows.size)[:step]
                )
                if len(positions):
                    rows = (
                        np.searchsorted(words.bounds, batch_start + positions, "right")
                        - 1
                    )
                    starts = (
                        batch_start
                        + positions
                        - words.bounds[rows]
                        - windows.offsets[matches]
                    )
                    in_bounds = (
                        batch_start + positions + windows.size <= words.bounds[rows + 1]
                    )
                    candidates = np.stack([rows, windows.items[matches], starts])
                    yield from zip(*candidates[:, in_bounds].tolist())

    @cached_property
    def _windows(self) -> list[_WindowIndex]:
        by_size = defaultdict(list)
        for item, length in enumerate(self._words.sizes().tolist()):
            size = self._rule.window_size(length)
            votes = BitVotes(self._words[item], self._heavy[item], size)
            fingerprints, offsets = np.unique(
                votes.fingerprints(size), return_index=True
            )
            by_size[size].append(
                (fingerprints, np.full(len(fingerprints), item), offsets)
            )
        concatenated = {
            size: map(np.concatenate, zip(*parts)) for size, parts in by_size.items()
        }
        return [
            _WindowIndex(
                size, HammingIndex(fingerprints, self._rule.radius), items, offsets
            )
            for size, (fingerprints, items, offsets) in concatenated.items()
        ]


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the word hashes and a mask of the words that get full SimHash weight.

    Short, common words are down-weighted because they would make all windows look similar.
    """
    normalised = pa.array(
        [normalize("NFKC", text).casefold() for text in texts.to_pylist()], "string"
    )
    cleaned = pc.replace_substring_regex(normalised, _NON_ASCII_PUNCTUATION, " ")
    words = Words.of(cleaned, PUNCTUATION_TABLE)
    return words.hashes, RaggedArray(
        words.lengths() > _SHORT_WORD_BYTES, words.hashes.bounds
    )


def _compute_item_weights(benchmark: DataFrame, config: LeakConfig) -> DataFrame:
    """Compute each item's `words`, `shingles` and shingle `weights`.

    A shingle that occurs in n distinct normalised item texts has weight 1 / n.
    """

    def tokenise(texts: pa.Array) -> list[pa.Array]:
        words, is_full_weight = _extract_features(texts)
        item_shingles = shingles(words, config.shingle_words).distinct()
        return [array.to_arrow() for array in (words, is_full_weight, item_shingles)]

    schema = "words array<long>, heavy array<boolean>, runs array<long>"
    distinct_df = benchmark.select(
        col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    items_df = (
        with_fields(distinct_df, apply_arrow_batches(tokenise, schema, "text"))
        .selectExpr("*", "size(words) AS n_words", "xxhash64(words) AS wording")
        .where(col("n_words") >= config.shortest_item)
    )
    shingles_df = items_df.select(
        "wording", explode_outer("runs").alias("shingle")
    ).distinct()
    weighted_shingle = struct("shingle", (1 / col("count")).alias("weight"))
    weights_df = (
        join_aggregate(shingles_df, shingles_df.groupBy("shingle").count(), ["shingle"])
        .groupBy("wording")
        .agg(sort_array(collect_list(weighted_shingle)).alias("weighted"))
    )
    return join_aggregate(items_df, weights_df, ["wording"]).selectExpr(
        "item_id",
        "wording",
        "n_words",
        "words",
        "heavy",
        "weighted.shingle AS shingles",
        "weighted.weight AS weights",
    )


def _find_leaks_by_block(
    docs: DataFrame, items_df: DataFrame, total_words: int, config: LeakConfig
) -> DataFrame:
    """Scan the documents once per benchmark block, then join the leaks back on the text hash."""
    ranked_df = rank_with_running_total(
        items_df, [col("n_words"), col("wording")], "n_words"
    )
    result_scratch = Scratch(docs.sparkSession)
    join_key = unique_column_name(docs, "digest")
    digest = md5(sanitise_text())
    block_results = []
    for offset in range(0, total_words, config.block_words):
        block_df = ranked_df.where(
            col("running_total").between(offset + 1, offset + config.block_words)
        )
        leaks = _BenchmarkBlock(block_df.toArrow(), config).leaks_of(sanitise_text())[
            "leaks"
        ]
        matches_df = docs.select(digest.alias(join_key), explode(leaks).alias("leak"))
        block_results.append(stored(result_scratch, matches_df))
    distinct_leaks = sort_array(collect_set("leak")).alias("leaks")
    leaks_df = (
        reduce(DataFrame.union, block_results).groupBy(join_key).agg(distinct_leaks)
    )
    joined_df = join_aggregate(
        docs.drop("leaks").withColumn(join_key, digest), leaks_df, [join_key]
    ).drop(join_key)
    return joined_df.withColumn("leaks", coalesce("leaks", F.array().cast(_LEAKS_TYPE)))
