"""Remove long passages that are exact or near duplicates of text in an earlier document.

Tokens are word shingles. For each of several hash functions, a text's compact windows give the
MinHash of every subsequence. Each window is matched only to the earliest window with the same
signature, so even a passage found in a third of the corpus produces just one match per document.
Where enough hash functions agree on a span, the corresponding source words are fetched, and the
full shingle set is used to verify the passage and find its boundaries.

The earliest document with a given MinHash may be only loosely similar and mask a later, true
source. Each window is therefore also matched to the earliest window with identical tokens. This
always links a copy, or the interior of a long duplicate, to a document with exactly the same words.

Exact duplicate detection does not depend on those matches. A word sequence present in two documents
shares all of its MinHashes, so every such minimum-length n-gram is hashed and joined to the
earliest document that contains it.

The remaining text is then compared against all other earlier documents. Spans with enough shared
MinHashes are indexed by token, and each span probes the index with its rarest tokens, at least one
of which any source must contain (prefix filtering). Candidates are checked in growing batches until
the span is removed or none are left. Sources that share tokens are packed into blocks, and a span
is shuffled once to each block it needs, which avoids materializing a row per pair of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.alignment import find_aligned_spans
from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    argsort_hashes,
    mix64,
    nest,
    concat_ranges,
    unnest,
)
from tillhouse.llm.compact_windows import (
    MatchSpans,
    compact_windows,
    find_covered_ranges,
    max_overlap_depth,
    merge_intervals,
)
from tillhouse.llm.frames import (
    apply_arrow_batches,
    select_identified_docs,
    let,
    slice_batches,
    stored,
    text_checksum,
    sanitise_text,
    join_evidence,
    with_fields,
)
from tillhouse.llm.prefix_filter import can_match_passage, select_prefix_positions
from tillhouse.llm.shared_keys import Entries, KeyStats, find_shared_keys
from tillhouse.llm.words import SHINGLE_WORDS, Words, shingles
from tillhouse.operators.bit_filter import bloom_filter_rows
from tillhouse.operators.frames import get_max_value
from tillhouse.scratch import Scratch

_PIECE_WORDS = 64
_WHOLE_WINDOW = 0
_BATCH_GROWTH = 16
_BLOCK_TOKENS = 1 << 18
_PROBE_FILTER_WORDS = 1 << 16
_PASSAGE_TYPE = (
    "struct<first_word long, end_word long, source_id long, similarity double>"
)
_PASSAGES_SCHEMA = f"passages array<{_PASSAGE_TYPE}>"
_PROBES_SCHEMA = "probes array<struct<token long, place int, holders long>>"
_SPAN_KEYS = ["text_no", "start"]
_MATCH_DTYPES = (np.int64, np.int32, np.int32, np.int32, np.int32)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Duplicate passage thresholds: minimum length (`shortest_words`) and Jaccard `similarity`.

    A pair is a candidate if `agreeing` of its `hashes` MinHashes match. Exact duplicates match on
    all of them. The defaults give 99.96% recall at the similarity threshold, and more above it.
    """

    shortest_words: int = 50
    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 7
    agreeing: int = 2

    @property
    def shortest(self) -> int:
        """Minimum passage length in tokens."""
        return self.shortest_words - self.shingle_words + 1

    @property
    def function_bits(self) -> int:
        return self.hashes.bit_length()


class Passage(NamedTuple):
    """A duplicated word range [`first_word`, `end_word`) and its source document."""

    first_word: int
    end_word: int
    source_id: int
    similarity: float


def remove_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages seen in earlier documents from `text`; add `passages` and `n_removed_words`.

    Words are split on ASCII whitespace, with A-Z lowercased. The earliest document keeps each
    passage, and repeats within a single document are retained. Texts with no duplicate passage,
    including null and empty ones, are unchanged. Rows that share an id are not compared with each
    other, and rows with a null id pass through. Existing columns with the new names are replaced.
    """
    texts = select_identified_docs(docs)
    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as stage_scratch:
            ranges_df = stored(
                scratch,
                _find_candidate_ranges(
                    _find_window_matches(texts, rule, stage_scratch), rule
                ),
            )
        with Scratch(docs.sparkSession) as stage_scratch:
            exact_df = stored(
                scratch, _find_exact_duplicates(ranges_df, texts, rule, stage_scratch)
            )
        candidates_df = _with_source_excerpts(
            ranges_df.select("doc_id", inline("candidates")), texts
        )
        verified_df = stored(
            scratch, _verify_candidates(texts, ranges_df, candidates_df, exact_df, rule)
        )
        spans_df = verified_df.select(
            "doc_id", "checksum", "text_no", inline("stretches")
        )
        passage_dfs = [verified_df, *_find_remaining_passages(spans_df, rule, scratch)]
        passages_df = stored(
            Scratch(docs.sparkSession), _group_passages_by_text(passage_dfs)
        )

    def deduplicate_text(evidence: Column) -> Column:
        deduplicated = apply_arrow_batches(
            _remove_passages,
            f"text string, n_removed_words long, {_PASSAGES_SCHEMA}",
            when(evidence.isNull(), "").otherwise(sanitise_text()),
            evidence["passages"],
        )
        return let(
            deduplicated,
            lambda result: result.withField("text", coalesce(result["text"], "text")),
        )

    return join_evidence(docs, passages_df, deduplicate_text, checksum=text_checksum())


def find_similar_spans(
    tokens: np.ndarray, source: np.ndarray, shift: int, rule: PassageDedupConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, similarity) for each span of `tokens` similar to a span of `source`.

    The shared tokens start as a single span, which is repeatedly split at its widest gap while it
    is below the similarity threshold or that gap would remove many novel words.
    """
    sequences = (
        RaggedArray(values, np.array([0, len(values)])) for values in (tokens, source)
    )
    alignments = find_aligned_spans(
        *sequences, [(0, 0, shift)], rule.shortest, rule.similarity
    )
    return (alignment[2:] for alignment in sorted(alignments))


def _windows(texts: pa.Array, rule: PassageDedupConfig) -> Entries:
    """Return each compact window's signature, centre, first-start offset and extra start count.

    The low bits of a signature hold the 1-based hash function id. The first function's windows are
    emitted again with id 0 and a signature computed over all their tokens.
    """
    seeds = mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)) | np.uint64(1)
    tokens = shingles(Words.of(texts).hashes, rule.shingle_words)
    parts = []
    for hash_id, seed in enumerate(seeds, 1):
        windows = compact_windows(
            RaggedArray(tokens.values * seed, tokens.bounds), rule.shortest
        )
        first, last = windows.starts(rule.shortest)
        offsets = (
            windows.centre - tokens.bounds[windows.row],
            windows.centre - first,
            last - first,
        )
        signatures_by_tag = {hash_id: tokens.values[windows.centre]}
        if hash_id == 1:
            prefix_sums = np.cumulative_sum(tokens.values, include_initial=True)
            signatures_by_tag[_WHOLE_WINDOW] = (
                prefix_sums[last + rule.shortest] - prefix_sums[first]
            )
        for tag, signatures in signatures_by_tag.items():
            parts.append(
                (windows.row, signatures << rule.function_bits | tag, *offsets)
            )
    rows, *fields = map(np.concatenate, zip(*parts))
    return Entries(rows, fields).take(np.argsort(rows, kind="stable"))


def _find_window_matches(
    texts: DataFrame, rule: PassageDedupConfig, scratch: Scratch
) -> DataFrame:
    """Match each shared window to the earliest with its signature; pack the `matches` per text.

    A match holds the source id, first and last start, shift to the source, and hash function id.
    """

    def pack_matches(
        labels: pa.Table, windows: Entries, shared: np.ndarray, stats: KeyStats
    ) -> pa.Table:
        rows, (signature, centre, start_offset, extra_starts) = windows.take(shared)
        first = centre - start_offset
        hash_id = signature & 2**rule.function_bits - 1
        fields = (
            stats.earliest,
            first,
            first + extra_starts,
            stats.place - centre,
            hash_id,
        )
        return labels.append_column(
            "matches", Entries(rows, fields).packed(len(labels), _MATCH_DTYPES)
        )

    return find_shared_keys(
        texts,
        scratch,
        labels=["doc_id"],
        entries_of=lambda batch: _windows(batch["text"], rule),
        kinds=(np.uint64, np.int32, np.int32, np.int32),
        conclude=pack_matches,
        schema="doc_id long, matches binary",
    ).where("length(matches) > 0")


def _find_candidate_ranges(
    matches_df: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the ranges to search for duplicates in each `doc_id`.

    `candidates` are token ranges, each with the source chunks to compare against.
    `shared` are ranges of start positions whose MinHashes all occur in other documents, earlier or
    later. `related` are token ranges in runs with enough shared MinHashes to form a candidate pair,
    and `suspect` are those where earlier documents alone provide enough.
    """
    margin = rule.shortest

    def compute_ranges(doc_ids: pa.Array, matches: pa.ListArray) -> list[pa.Array]:
        text_indices, fields = Entries.unpacked(matches.flatten(), _MATCH_DTYPES)
        doc_rows = np.repeat(
            np.arange(len(doc_ids)), matches.value_lengths().to_numpy()
        )
        table = np.array([doc_rows[text_indices], *fields], np.int64)
        if len(doc_rows) > len(doc_ids):
            # Deduplicate matches across texts that share an id.
            table = np.unique(table, axis=1)
        rows, source, *_, hash_id = table
        is_earlier = source < doc_ids.to_numpy()[rows]
        is_minhash = hash_id != _WHOLE_WINDOW
        return [
            build_candidates(table[:, is_earlier], len(doc_ids)),
            build_covered_ranges(table[:, is_minhash], len(doc_ids), rule.hashes, 1),
            build_covered_ranges(
                table[:, is_minhash], len(doc_ids), rule.agreeing, rule.shortest
            ),
            build_covered_ranges(
                table[:, is_minhash & is_earlier],
                len(doc_ids),
                rule.agreeing,
                rule.shortest,
            ),
        ]

    def build_covered_ranges(
        matches: np.ndarray, row_count: int, min_depth: int, length: int
    ) -> pa.ListArray:
        rows, _, first, last, *_ = matches
        start, end = find_covered_ranges(
            (rows << 32) + first, (rows << 32) + last, min_depth
        )
        start, end = find_covered_ranges(start, end + length - 2, 1)
        rows = start >> 32
        return nest(rows, row_count, start=start - (rows << 32), end=end - (rows << 32))

    def build_candidates(matches: np.ndarray, row_count: int) -> pa.ListArray:
        rows, source, first, last, shift, hash_id = matches
        # If every MinHash was seen earlier, weaker matches may have split the true source's votes.
        all_seen = (
            max_overlap_depth((rows << 32) + first, (rows << 32) + last) >= rule.hashes
        )
        votes = np.where(all_seen | (hash_id == _WHOLE_WINDOW), rule.agreeing, 1)
        weighted = MatchSpans(
            *np.repeat([rows, source, first, last, shift, shift], votes, axis=1)
        )
        merged = merge_intervals(weighted, rule.agreeing, margin)
        start = np.maximum(merged.first - margin, 0)
        end = merged.last + rule.shortest + margin
        first_chunk = np.maximum(start + merged.least_shift, 0) // _PIECE_WORDS
        shift = (merged.least_shift + merged.most_shift) // 2
        columns = {
            "source_id": merged.source,
            "start": start,
            "end": end,
            "shift": start + shift - first_chunk * _PIECE_WORDS,
            "first_piece": first_chunk,
            "last_piece": (end + merged.most_shift) // _PIECE_WORDS,
        }
        return nest(merged.row, row_count, **columns)

    fields = "source_id long, start long, end long, shift long, first_piece long, last_piece long"
    spans_type = "array<struct<start long, end long>>"
    schema = f"candidates array<struct<{fields}>>, shared {spans_type}, related {spans_type}, suspect {spans_type}"
    return (
        matches_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_set("matches").alias("matches"))
        .select(
            "doc_id",
            apply_arrow_batches(compute_ranges, schema, "doc_id", "matches").alias(
                "leads"
            ),
        )
        .select("doc_id", "leads.*")
    )


def _find_exact_duplicates(
    ranges_df: DataFrame, texts: DataFrame, rule: PassageDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return `repeats` per `doc_id`: each text's exact duplicate ranges and their earliest sources.

    Every minimum-length n-gram that starts in a shared range is hashed and matched to the earliest
    document containing it. Consecutive n-grams with the same source are merged.
    """

    def hash_ngrams(batch: pa.RecordBatch) -> Entries:
        words = Words.of(batch["text"]).hashes
        ngrams = shingles(words, rule.shortest_words)
        rows, fields = unnest(batch["shared"])
        start, end = (field.to_numpy() for field in fields)
        # Clamp the range, since it may come from a longer text with the same id.
        end = np.minimum(end, words.sizes()[rows] - rule.shortest_words + 1)
        sizes = np.maximum(end - start, 0)
        rows = np.repeat(rows, sizes)
        starts = concat_ranges(start, sizes)
        return Entries(rows, [ngrams.values[ngrams.bounds[rows] + starts], starts])

    def merge_ngrams(
        labels: pa.Table, ngrams: Entries, shared: np.ndarray, stats: KeyStats
    ) -> pa.Table:
        is_seen = stats.earliest < labels["doc_id"].to_numpy()[ngrams.rows[shared]]
        (rows, (_, starts)), sources = (
            ngrams.take(shared[is_seen]),
            stats.earliest[is_seen],
        )
        is_run_start = np.ones(len(rows), bool)
        is_run_start[1:] = (
            (np.diff(rows) > 0) | (np.diff(starts) > 1) | (sources[1:] != sources[:-1])
        )
        columns = (
            starts[is_run_start],
            starts[np.roll(is_run_start, -1)] + rule.shortest_words,
            sources[is_run_start],
        )
        return pa.table(
            [*labels.take(rows[is_run_start]).columns, *columns],
            ["doc_id", *passage_cols],
        )

    passage_cols = ["checksum", "first_word", "end_word", "source_id"]
    shared_df = ranges_df.where("size(shared) > 0").select("doc_id", "shared")
    shared_texts_df = bloom_filter_rows(texts, shared_df, "doc_id").join(
        shared_df, "doc_id"
    )
    exact_df = find_shared_keys(
        shared_texts_df.withColumn("checksum", text_checksum()),
        scratch,
        labels=["doc_id", "checksum"],
        entries_of=hash_ngrams,
        kinds=(np.uint64, np.int32),
        conclude=merge_ngrams,
        schema="doc_id long, checksum long, first_word int, end_word int, source_id long",
    )
    return exact_df.groupBy("doc_id").agg(
        collect_set(struct(*passage_cols)).alias("repeats")
    )


def _with_source_excerpts(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach a source excerpt to each candidate and group the `candidates` by `doc_id`.

    Excerpts are built from fixed-size chunks, so even a source quoted by every document is split
    only once. If several texts share a source id, each produces its own excerpt.
    """

    def extract_chunks(sources: pa.Array, requested: pa.ListArray) -> list[list]:
        words, chunks = Words.of(sources), []
        for row, content in enumerate(sources.cast(pa.binary()).to_pylist()):
            offsets = [*words.byte_spans(row)[::_PIECE_WORDS, 0].tolist(), len(content)]
            chunk_ids = (
                i for i in requested[row].values.to_numpy() if i + 1 < len(offsets)
            )
            chunks.append(
                [(i, content[offsets[i] : offsets[i + 1]]) for i in chunk_ids]
            )
        return [chunks]

    requests_df = candidates_df.withColumn(
        "piece", explode(sequence("first_piece", "last_piece"))
    )
    chunk_ids_df = requests_df.groupBy("source_id").agg(
        sort_array(collect_set("piece")).alias("wanted")
    )
    extracted = apply_arrow_batches(
        extract_chunks,
        "pieces array<struct<piece long, words string>>",
        "text",
        "wanted",
    )
    sources_df = bloom_filter_rows(
        texts.toDF("source_id", "text"), candidates_df, "source_id"
    )
    chunks_df = sources_df.join(chunk_ids_df.hint("rebalance"), "source_id").select(
        "source_id", text_checksum().alias("checksum"), inline(extracted["pieces"])
    )
    sorted_chunks = sort_array(collect_set(struct("piece", "words")))
    candidate_cols = ["source_id", "start", "end", "shift"]
    return (
        requests_df.join(chunks_df, ["source_id", "piece"])
        .repartition("doc_id")
        .groupBy("doc_id", *candidate_cols, "first_piece", "checksum")
        .agg(concat_ws(" ", sorted_chunks["words"]).alias("excerpt"))
        .groupBy("doc_id")
        .agg(collect_list(struct(*candidate_cols, "excerpt")).alias("candidates"))
    )


def _verify_candidates(
    texts: DataFrame,
    ranges_df: DataFrame,
    candidates_df: DataFrame,
    exact_df: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return each text's verified duplicate `passages` and its related spans (`stretches`).

    The `standing` mask marks a span's remaining tokens: those in a `suspect` range with at least
    one word outside the verified passages.
    """

    def verify_batch(
        contents: pa.Array,
        checksums: pa.Array,
        candidates: pa.ListArray,
        duplicates: pa.ListArray,
        related: pa.ListArray,
        suspect: pa.ListArray,
    ) -> tuple[list, list]:
        words = Words.of(contents).hashes
        tokens = shingles(words, rule.shingle_words)
        passages = _find_similar_passages(tokens, candidates, rule)
        spans = []
        exact_passages = _get_exact_passages(checksums, duplicates)
        per_text = zip(
            passages, exact_passages, _to_tuple_lists(related), _to_tuple_lists(suspect)
        )
        for row, (verified, exact, related_ranges, suspect_ranges) in enumerate(
            per_text
        ):
            verified.update(
                _filter_uncovered_passages(verified, exact, len(words[row]))
            )
            spans.append(
                list(
                    _iter_related_spans(
                        tokens[row],
                        related_ranges,
                        suspect_ranges,
                        verified,
                        exact,
                        rule,
                    )
                )
            )
        return list(map(sorted, passages)), spans

    relevant_df = ranges_df.where("size(related) > 0 OR size(candidates) > 0")
    span_type = "struct<start long, tokens array<long>, standing array<boolean>>"
    input_cols = ("text", "checksum", "candidates", "repeats", "related", "suspect")
    return (
        texts.join(relevant_df.select("doc_id", "related", "suspect"), "doc_id")
        .join(candidates_df.hint("merge"), "doc_id", "left")
        .join(exact_df, "doc_id", "left")
        .withColumn("checksum", text_checksum())
        .withColumn(
            "found",
            apply_arrow_batches(
                verify_batch,
                f"{_PASSAGES_SCHEMA}, stretches array<{span_type}>",
                *input_cols,
            ),
        )
        .select(
            "doc_id",
            "checksum",
            monotonically_increasing_id().alias("text_no"),
            "found.*",
        )
    )


def _find_similar_passages(
    tokens: RaggedArray, candidates: pa.ListArray, rule: PassageDedupConfig
) -> list[set[Passage]]:
    """Return the passages in each text that are similar to its candidates' source excerpts."""
    rows, (*numeric_fields, excerpts) = unnest(candidates)
    source_ids, starts, ends, shifts = (column.to_numpy() for column in numeric_fields)
    sizes = np.maximum(np.minimum(ends, tokens.sizes()[rows]) - starts, 0)
    query_tokens = RaggedArray(
        tokens.values[concat_ranges(tokens.bounds[rows] + starts, sizes)],
        sizes_to_offsets(sizes),
    )
    source_tokens = shingles(Words.of(excerpts).hashes, rule.shingle_words)
    pairs = ((i, i, shift) for i, shift in enumerate(shifts.tolist()))
    alignments = find_aligned_spans(
        query_tokens, source_tokens, pairs, rule.shortest, rule.similarity
    )
    passages = [set() for _ in range(len(tokens))]
    for i, _, low, high, similarity in alignments:
        start = int(starts[i])
        source_id = int(source_ids[i])
        passages[rows[i]].add(
            Passage(
                start + low,
                start + high + rule.shingle_words - 1,
                source_id,
                similarity,
            )
        )
    return passages


def _iter_related_spans(
    tokens: np.ndarray,
    related_ranges: list[tuple],
    suspect_ranges: list[tuple],
    verified: set[Passage],
    exact: list[Passage],
    rule: PassageDedupConfig,
) -> Iterator[tuple]:
    """Yield a text's related spans, skipping those that appear verbatim in an earlier text."""
    remaining = np.zeros(len(tokens), bool)
    overlap = rule.shingle_words - 1
    for start, end in suspect_ranges:
        remaining[start:end] = True
    for passage in verified:
        remaining[passage.first_word : passage.end_word - overlap] = False
    for start, end in related_ranges:
        is_duplicate = any(
            run.first_word <= start and end + overlap <= run.end_word for run in exact
        )
        if start + rule.shortest <= len(tokens) and not is_duplicate:
            yield start, tokens[start:end].view(np.int64), remaining[start:end]


def _find_remaining_passages(
    spans_df: DataFrame, rule: PassageDedupConfig, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the `passages` that cover remaining tokens, one DataFrame per batch of sources.

    The batches cover every source, so no match is missed, while common passages resolve against
    the first few. Only a span with many near misses and no full match is compared with all of them.
    """
    with Scratch(spans_df.sparkSession) as stage_scratch:
        unresolved_df = stored(
            scratch, _find_unresolved_spans(spans_df, rule, stage_scratch)
        )
    blocks_df, n_checked = None, 0
    while n_checked < (
        get_max_value(unresolved_df.select(inline("probes")), "holders") or 0
    ):
        if blocks_df is None:
            blocks_df, index_df = _build_source_blocks(spans_df, unresolved_df, scratch)
        batch_end = max(n_checked, 1) * _BATCH_GROWTH
        ranks = range(n_checked, batch_end)
        assignments_df = stored(
            scratch, _assign_spans_to_blocks(unresolved_df, index_df, ranks)
        )
        passages_df = stored(
            scratch,
            _match_passages_in_blocks(
                blocks_df, assignments_df, unresolved_df, ranks, rule
            ),
        )
        yield passages_df
        unresolved_df = stored(
            scratch,
            _update_unresolved_spans(unresolved_df, passages_df, batch_end, rule),
        )
        n_checked = batch_end


def _update_unresolved_spans(
    unresolved_df: DataFrame,
    passages_df: DataFrame,
    n_checked: int,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Keep spans that still have unchecked sources, recomputing probes where passages matched."""
    pending_df = unresolved_df.where(array_max("probes.holders") > n_checked)
    removals_df = passages_df.select(*_SPAN_KEYS, col("passages").alias("cuts"))
    unchanged_df = pending_df.join(removals_df, _SPAN_KEYS, "left_anti")
    return unchanged_df.unionByName(
        _with_probe_tokens(pending_df.join(removals_df, _SPAN_KEYS), rule)
    )


def _find_unresolved_spans(
    spans_df: DataFrame, rule: PassageDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return spans whose remaining tokens may be duplicates, with `probes` for source lookup.

    The `old` column lists the tokens seen in earlier texts, each encoded as a single integer:
    frequency * span length + position.
    """

    def explode_tokens(batch: pa.RecordBatch) -> Entries:
        tokens = RaggedArray.from_arrow(batch["tokens"], np.uint64)
        remaining = RaggedArray.from_arrow(batch["standing"], bool)
        return Entries(
            tokens.owners(),
            [tokens.values, concat_ranges(0, tokens.sizes()), remaining.values],
        )

    def build_probes(
        labels: pa.Table, entries: Entries, shared: np.ndarray, stats: KeyStats
    ) -> pa.Table:
        rows, (tokens, positions, remaining) = entries
        is_seen = stats.earliest < labels["doc_id"].to_numpy()[rows[shared]]
        indices = shared[is_seen]
        bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
        encoded = (
            stats.times[is_seen] * np.diff(bounds)[rows[indices]] + positions[indices]
        )
        seen = RaggedArray(encoded, np.searchsorted(indices, bounds))
        has_min_overlap = seen.sizes() >= rule.similarity * rule.shortest
        unresolved = (
            labels.append_column("tokens", RaggedArray(tokens, bounds).to_arrow())
            .append_column("standing", RaggedArray(remaining, bounds).to_arrow())
            .append_column("old", seen.to_arrow())
            .filter(has_min_overlap & (seen.where(remaining[indices]).sizes() > 0))
        )
        columns = (
            unresolved[name].combine_chunks() for name in ("tokens", "standing", "old")
        )
        probes = _select_probe_tokens(
            *map(RaggedArray.from_arrow, columns, (np.int64, bool, np.int64)), rule
        )
        return unresolved.append_column("probes", probes).filter(
            probes.value_lengths().to_numpy() > 0
        )

    key_cols = ["doc_id", "checksum", *_SPAN_KEYS]
    array_fields = f"tokens array<long>, standing array<boolean>, old array<long>, {_PROBES_SCHEMA}"
    return find_shared_keys(
        spans_df,
        scratch,
        labels=key_cols,
        entries_of=explode_tokens,
        kinds=(np.uint64, np.int32, np.bool_),
        conclude=build_probes,
        schema=", ".join([*(f"{name} long" for name in key_cols), array_fields]),
    )


def _with_probe_tokens(spans_df: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Mask out the passages in `cuts`, recompute `probes`, and keep spans that can still match."""

    def update_probes(
        starts: pa.Array,
        tokens: pa.ListArray,
        remaining: pa.ListArray,
        seen: pa.ListArray,
        removals: pa.ListArray,
    ) -> tuple[pa.ListArray, pa.ListArray]:
        span_tokens = RaggedArray.from_arrow(tokens, np.int64)
        seen_tokens = RaggedArray.from_arrow(seen, np.int64)
        remaining_mask = RaggedArray.from_arrow(remaining, bool)
        for row, (start, passages) in enumerate(
            zip(starts.to_pylist(), _to_tuple_lists(removals))
        ):
            for first, end, *_ in passages:
                remaining_mask[row][
                    first - start : end - start - rule.shingle_words + 1
                ] = False
        return remaining_mask.to_arrow(), _select_probe_tokens(
            span_tokens, remaining_mask, seen_tokens, rule
        )

    schema = f"standing array<boolean>, {_PROBES_SCHEMA}"
    updated = apply_arrow_batches(
        update_probes, schema, "start", "tokens", "standing", "old", "cuts"
    )
    return with_fields(spans_df, updated).where("size(probes) > 0").drop("cuts")


def _select_probe_tokens(
    tokens: RaggedArray,
    remaining: RaggedArray,
    seen: RaggedArray,
    rule: PassageDedupConfig,
) -> pa.ListArray:
    """Select probe tokens per span so that any source covering a remaining token contains one."""
    thresholds = rule.shortest, rule.similarity
    frequencies = RaggedArray(np.zeros(len(tokens.values), np.int64), tokens.bounds)
    selected = [np.empty(0, np.int64)]
    for row, (span_tokens, span_remaining, encoded, span_freqs) in enumerate(
        zip(tokens, remaining, seen, frequencies)
    ):
        counts, positions = np.divmod(encoded, len(span_tokens))
        span_freqs[positions] = counts
        if span_remaining[positions].any() and can_match_passage(
            span_tokens, span_freqs > 0, span_remaining, *thresholds
        ):
            selected.append(
                tokens.bounds[row]
                + select_prefix_positions(
                    span_tokens, span_freqs, span_remaining, *thresholds
                )
            )
    indices = np.concatenate(selected)
    rows = np.searchsorted(tokens.bounds, indices, "right") - 1
    offsets = (indices - tokens.bounds[rows]).astype(np.int32)
    return nest(
        rows,
        len(tokens),
        token=tokens.values[indices],
        place=offsets,
        holders=frequencies.values[indices],
    )


def _doc_sampling_position() -> Column:
    """Hash `doc_id` to [0, 1). Scaled by a token's frequency, this is the source's batching rank."""
    return pmod(xxhash64("doc_id"), lit(2**32)) / 2**32


def _build_source_blocks(
    spans_df: DataFrame, unresolved_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Pack spans that contain a probe into blocks, and index their rank range by token and block.

    Spans are sorted by their highest probe frequency and smallest probe token to co-locate similar
    ones. The ordering only reduces block lookups: the index is complete in any order.
    """
    probes_df = unresolved_df.select(inline("probes")).select("token", "holders")
    tokens_df = spans_df.select(
        "doc_id",
        *_SPAN_KEYS,
        size("tokens").alias("size"),
        explode("tokens").alias("token"),
    )
    sort_cols = ["holders", "token", "luck", *_SPAN_KEYS]
    token_offset = F.sum("size").over(
        Window.partitionBy("shelf").orderBy(*sort_cols)
    ) - col("size")
    block_id = shiftleft("shelf", 32) + floor(token_offset / _BLOCK_TOKENS)
    rank = floor(col("luck") * col("holders"))
    with Scratch(spans_df.sparkSession) as stage_scratch:
        postings_df = bloom_filter_rows(
            tokens_df, probes_df, "token", _PROBE_FILTER_WORDS
        )
        postings_df = stored(
            stage_scratch,
            postings_df.join(probes_df.distinct().hint("rebalance"), "token"),
        )
        postings_df = postings_df.withColumn("luck", _doc_sampling_position())
        layout_df = stored(
            stage_scratch,
            postings_df.groupBy(*_SPAN_KEYS, "size", "luck")
            .agg(F.max("holders").alias("holders"), F.min("token").alias("token"))
            .repartitionByRange(*sort_cols)
            .withColumn("shelf", spark_partition_id().cast("long"))
            .select(*_SPAN_KEYS, block_id.alias("block")),
        )
        blocks_df = spans_df.join(layout_df, _SPAN_KEYS).select(
            "block",
            col("doc_id").alias("source_id"),
            _doc_sampling_position().alias("luck"),
            "tokens",
        )
        index_df = (
            postings_df.join(layout_df, _SPAN_KEYS)
            .groupBy("token", "block")
            .agg(F.min(rank).alias("first_turn"), F.max(rank).alias("last_turn"))
        )
        return stored(scratch, blocks_df), stored(scratch, index_df)


def _assign_spans_to_blocks(
    unresolved_df: DataFrame, index_df: DataFrame, ranks: range
) -> DataFrame:
    """Return one row per unresolved span and `block` where its probes may hit a source in `ranks`."""
    token_blocks_df = (
        index_df.where(
            (col("first_turn") < ranks.stop) & (col("last_turn") >= ranks.start)
        )
        .groupBy("token")
        .agg(sort_array(collect_list("block")).alias("blocks"))
    )
    # Spark underestimates the size of arrays and exploded rows; the hint prevents a broadcast join.
    return (
        unresolved_df.select(
            *_SPAN_KEYS, size("standing").alias("size"), inline("probes")
        )
        .where(col("holders") > ranks.start)
        .join(token_blocks_df.hint("merge"), "token")
        .repartition(*_SPAN_KEYS)
        .groupBy(*_SPAN_KEYS, "size")
        .agg(array_distinct(flatten(collect_set("blocks"))).alias("blocks"))
        .select(*_SPAN_KEYS, "size", explode("blocks").alias("block"))
    )


def _match_passages_in_blocks(
    blocks_df: DataFrame,
    assignments_df: DataFrame,
    unresolved_df: DataFrame,
    ranks: range,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return each span's `passages` that match a source in `ranks` and cover a remaining token.

    A block's query spans are hashed into tiles of roughly one block each to keep groups small.
    """
    key_cols = ["doc_id", "checksum", *_SPAN_KEYS]
    tile_cols = ["block", "tile"]
    passage_type = pa.struct(zip(Passage._fields, [*[pa.int64()] * 3, pa.float64()]))

    def match_tile(queries: pa.Table, sources: pa.Table) -> pa.Table:
        sources, in_batch = _select_batch_sources(queries, sources, ranks)
        query_tokens, source_tokens = (
            RaggedArray.from_arrow(table["tokens"].combine_chunks(), np.int64)
            for table in (queries, sources)
        )
        remaining = RaggedArray.from_arrow(
            queries["standing"].combine_chunks(), bool
        ).values
        pairs = _iter_candidate_pairs(
            queries, sources, source_tokens, in_batch, rule.shortest
        )
        alignments = find_aligned_spans(
            query_tokens,
            source_tokens,
            pairs,
            rule.shortest,
            rule.similarity,
            remaining,
        )
        starts = queries["start"].to_pylist()
        source_ids = sources["source_id"].to_pylist()
        earliest = {}
        for row, source_row, low, high, similarity in alignments:
            span = row, starts[row] + low, starts[row] + high + rule.shingle_words - 1
            match = source_ids[source_row], similarity
            earliest[span] = min(match, earliest.get(span, match))
        rows = pa.array([row for row, *_ in earliest], pa.int64())
        passages = [(*span[1:], *match) for span, match in earliest.items()]
        return (
            queries.select(key_cols)
            .take(rows)
            .append_column("passage", pa.array(passages, passage_type))
        )

    schema = ", ".join(
        [*(f"{name} long" for name in key_cols), f"passage {_PASSAGE_TYPE}"]
    )
    tile_counts_df = assignments_df.groupBy("block").agg(
        ceil(F.sum("size") / _BLOCK_TOKENS).alias("tiles")
    )
    queries_df = (
        assignments_df.join(tile_counts_df, "block")
        .withColumn("tile", pmod(xxhash64(*_SPAN_KEYS), "tiles"))
        .join(unresolved_df.hint("merge"), _SPAN_KEYS)
        .select(*tile_cols, *key_cols, "tokens", "standing", "probes")
    )
    sources_df = bloom_filter_rows(
        blocks_df, assignments_df, "block", _PROBE_FILTER_WORDS
    )
    sources_df = sources_df.join(tile_counts_df.hint("merge"), "block").selectExpr(
        "block AS source_block",
        "explode(sequence(0L, tiles - 1)) AS source_tile",
        "source_id",
        "luck",
        "tokens",
    )
    return (
        queries_df.groupBy(*tile_cols)
        .cogroup(sources_df.groupBy("source_block", "source_tile"))
        .applyInArrow(match_tile, schema)
        .repartition(*_SPAN_KEYS)
        .groupBy(*key_cols, "passage.first_word", "passage.end_word")
        .agg(F.min("passage").alias("passage"))
        .groupBy(*key_cols)
        .agg(collect_list("passage").alias("passages"))
    )


def _select_batch_sources(
    queries: pa.Table, sources: pa.Table, ranks: range
) -> tuple[pa.Table, np.ndarray]:
    """Return the sources whose rank for some probe token is in `ranks`, and a mask of those tokens."""
    _, (probe_tokens, _, counts) = unnest(queries["probes"].combine_chunks())
    tokens = RaggedArray.from_arrow(sources["tokens"].combine_chunks(), np.int64)
    probe_indices = pc.index_in(tokens.values, probe_tokens).fill_null(-1).to_numpy()
    in_batch = probe_indices >= 0
    rank = (
        sources["luck"].to_numpy()[tokens.owners()[in_batch]]
        * counts.to_numpy()[probe_indices[in_batch]]
    )
    in_batch[probe_indices >= 0] = (rank >= ranks.start) & (rank < ranks.stop)
    is_selected = tokens.where(in_batch).sizes() > 0
    return sources.filter(is_selected), in_batch[np.repeat(is_selected, tokens.sizes())]


def _iter_candidate_pairs(
    queries: pa.Table,
    sources: pa.Table,
    tokens: RaggedArray,
    in_batch: np.ndarray,
    band_width: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (query row, source row, shift) for probe hits on earlier sources in the current batch.

    Shifts are bucketed by `band_width`. A pair is emitted once per bucket, with its smallest shift.
    """
    order = np.flatnonzero(in_batch)[argsort_hashes(tokens.values[in_batch])]
    sorted_tokens = tokens.values[order]
    source_rows = tokens.owners()[order]
    source_positions = order - tokens.bounds[source_rows]
    source_ids = sources["source_id"].to_numpy()[source_rows]
    for row, (doc_id, probes) in enumerate(
        zip(queries["doc_id"].to_pylist(), queries["probes"])
    ):
        probe_tokens, positions, _ = (
            field.to_numpy() for field in probes.values.flatten()
        )
        low = np.searchsorted(sorted_tokens, probe_tokens)
        sizes = np.searchsorted(sorted_tokens, probe_tokens, "right") - low
        hits = concat_ranges(low, sizes)
        is_earlier = source_ids[hits] < doc_id
        hits = hits[is_earlier]
        shifts = source_positions[hits] - np.repeat(positions, sizes)[is_earlier]
        keys = np.sort((source_rows[hits] << 32) + shifts)
        hit_rows = (keys + 2**31) >> 32
        shifts = keys - (hit_rows << 32)
        is_first_in_band = np.diff(keys - shifts % band_width, prepend=-(2**32)) > 0
        yield from zip(
            repeat(row),
            hit_rows[is_first_in_band].tolist(),
            shifts[is_first_in_band].tolist(),
        )


def _group_passages_by_text(passage_dfs: list[DataFrame]) -> DataFrame:
    exploded_dfs = (
        df.select("doc_id", "checksum", explode("passages")) for df in passage_dfs
    )
    return (
        reduce(DataFrame.union, exploded_dfs)
        .groupBy("doc_id", "checksum")
        .agg(sort_array(collect_set("col")).alias("passages"))
    )


def _remove_passages(texts: pa.Array, passages: pa.ListArray) -> tuple:
    """Return the cleaned texts (null if unchanged), the removed word counts, and the passages."""
    words = Words.of(texts)
    passage_lists = _to_tuple_lists(passages)
    cleaned = [None] * len(texts)
    n_removed = [0] * len(texts)
    for row, row_passages in enumerate(passage_lists):
        if row_passages:
            cleaned[row], n_removed[row] = _strip_passage_words(
                texts[row].as_buffer(), words.byte_spans(row), row_passages
            )
    return cleaned, n_removed, passage_lists


def _to_tuple_lists(lists: pa.ListArray) -> list[list[tuple]]:
    """Convert lists of numeric structs to lists of tuples, treating null lists as empty."""
    rows, fields = unnest(lists)
    result = [[] for _ in range(len(lists))]
    for row, values in zip(
        rows.tolist(), zip(*(field.to_numpy().tolist() for field in fields))
    ):
        result[row].append(values)
    return result


def _get_exact_passages(
    checksums: pa.Array, duplicates: pa.ListArray
) -> list[list[Passage]]:
    """Return each text's exact duplicates, filtering by checksum since texts may share an id."""
    return [
        [
            Passage(*passage, 1.0)
            for entry_checksum, *passage in entries
            if entry_checksum == checksum
        ]
        for checksum, entries in zip(checksums.to_pylist(), _to_tuple_lists(duplicates))
    ]


def _filter_uncovered_passages(
    known: set[Passage], candidates: list[Passage], n_words: int
) -> list[Passage]:
    """Keep candidates with a word not covered by a `known` passage of the same or an earlier source."""
    earliest = np.full(n_words, np.iinfo(np.int64).max)
    for first, end, source_id, _ in known:
        earliest[first:end] = np.minimum(earliest[first:end], source_id)
    return [
        passage
        for passage in candidates
        if passage.source_id < earliest[passage.first_word : passage.end_word].max()
    ]


def _strip_passage_words(
    content: pa.Buffer, byte_spans: np.ndarray, passages: list[tuple]
) -> tuple[bytes, int]:
    """Remove passage words and their trailing whitespace; return the text and removed word count."""
    is_removed = np.zeros(len(byte_spans), bool)
    for first, end, *_ in passages:
        is_removed[first:end] = True
    sizes = np.diff(byte_spans[1:, 0], prepend=0, append=len(content))
    cleaned = np.frombuffer(content, np.uint8)[~np.repeat(is_removed, sizes)].tobytes()
    return cleaned.rstrip() if is_removed[-1] else cleaned, int(is_removed.sum())
