"""Remove blocks of lines that a document shares with an earlier document.

Documents are candidates if they share a *fingerprint*: the hash of a line too long to repeat by
chance, or of a short line plus enough adjacent lines to reach that length. Each fingerprint maps to
one source, the earliest document that contains it. No frequency cap is needed, because even a very
common fingerprint yields at most one pair per document. Sources are aligned using patience diff,
starting with the one that has the rarest fingerprint, as it is the most likely origin. A more
frequent fingerprint is checked only if its lines have not been deleted by then. Only line hashes
are shuffled for alignment, and long sources are split into sections.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    mix64,
    nest,
    concat_ranges,
)
from tillhouse.llm.frames import (
    apply_arrow_batches,
    select_identified_docs,
    let,
    stored,
    text_checksum,
    sanitise_text,
    join_evidence,
    with_fields,
)
from tillhouse.llm.patience import align
from tillhouse.llm.words import WHITESPACE
from tillhouse.scratch import Scratch

MIN_BLOCK_LENGTH = 20
SECTION_LINES = 64


def delete_common_blocks(
    docs: DataFrame, shortest_block: int = MIN_BLOCK_LENGTH
) -> DataFrame:
    """Remove from each `text` the blocks of lines that match an earlier document.

    Lines are trimmed before comparison. A block must have at least `shortest_block` characters, so
    a long duplicate line is always removed and a short one only as part of a larger block. A blank
    line is removed along with the preceding line. Adds `n_deleted_lines` and the `source_ids` of
    the removed blocks, ordered by rarest fingerprint.

    Texts with no duplicate block, including null or empty ones, are unchanged; an exact duplicate
    becomes empty. Rows with the same id are not compared with each other, and rows with a null id
    are unchanged. Existing columns with the output names are overwritten.
    """
    with Scratch(docs.sparkSession) as scratch:
        hashed = stored(
            scratch, _hash_lines(select_identified_docs(docs), shortest_block)
        )
        deletions = _find_duplicate_lines(
            hashed, _find_candidate_sections(hashed, shortest_block), shortest_block
        )
        deletions = stored(Scratch(docs.sparkSession), deletions)

    def apply_deletions(result: Column) -> Column:
        remaining = F.filter(
            split(sanitise_text(), "\n"), lambda _, i: ~result["deleted"][i]
        )
        text = when(result.isNull(), col("text")).otherwise(concat_ws("\n", remaining))
        return struct(
            text.alias("text"),
            coalesce(result["n_deleted_lines"], lit(0)).alias("n_deleted_lines"),
            coalesce(result["source_ids"], array()).alias("source_ids"),
        )

    return join_evidence(docs, deletions, apply_deletions, checksum=text_checksum())


class TargetDocument:
    """A document's line hashes and lengths, with a mask of the lines deleted so far."""

    def __init__(
        self, hashes: Sequence[int], lengths: Sequence[int], shortest_block: int
    ):
        self._lines = hashes
        self._all_lengths = lengths
        self._shortest_block = shortest_block
        self._lengths = [length for length in lengths if length]
        self._deleted = [False] * len(hashes)

    def delete_blocks_of(self, source_lines: list[int], matches: list[dict]) -> bool:
        """Delete the blocks that align with `source_lines`.

        Returns False, deleting nothing, if every fingerprint match was already deleted. Alignment
        preserves line order, so the moved or repeated blocks it misses are located by their
        fingerprint matches instead.
        """

        def is_pending(match: dict) -> bool:
            return not all(
                self._deleted[match["place"] : match["place"] + match["size"]]
            )

        pending_positions = [match["place"] for match in filter(is_pending, matches)]
        positions = list(self._left_within(len(source_lines), pending_positions))
        for index, source_pos in align(
            [self._lines[i] for i in positions], source_lines
        ):
            if not self._deleted[positions[index]]:
                self._delete_around(positions[index], source_pos, source_lines)
        for match in filter(is_pending, matches):
            self._delete_around(match["place"], match["source_place"], source_lines)
        return bool(pending_positions)

    def deleted_lines(self) -> list[bool]:
        """Return the deletion mask for all lines, including blank ones."""
        mask, index = [], -1
        for length in self._all_lengths:
            index += length > 0
            mask.append(self._deleted[max(index, 0)])
        return mask

    def _left_within(self, radius: int, positions: list[int]) -> Iterator[int]:
        """Yield the indices of undeleted lines within `radius` of the sorted `positions`.

        Only these lines can be in the same block as one of the positions.
        """
        end = 0
        for pos in positions:
            start, end = max(end, pos - radius), min(pos + radius, len(self._lines))
            yield from (i for i in range(start, end) if not self._deleted[i])

    def _delete_around(
        self, pos: int, source_pos: int, source_lines: list[int]
    ) -> None:
        """Extend a match in both directions and delete it if it meets the minimum block length."""
        target_lines = self._lines
        offset = source_pos - pos
        start = pos
        end = pos
        while (
            start > max(0, -offset)
            and target_lines[start - 1] == source_lines[start - 1 + offset]
        ):
            start -= 1
        while (
            end < min(len(target_lines), len(source_lines) - offset)
            and target_lines[end] == source_lines[end + offset]
        ):
            end += 1
        if sum(self._lengths[start:end]) >= self._shortest_block:
            self._deleted[start:end] = [True] * (end - start)


def _hash_lines(texts: DataFrame, shortest_block: int) -> DataFrame:
    """Compute line `lengths`, non-blank line `hashes` and fingerprints (`clues`) for each `doc`.

    The `doc` key combines the id with a checksum to distinguish different texts with the same id.
    """

    def summarise_lines(lines: Column) -> Column:
        return struct(
            transform(lines, lambda line: F.length(line)).alias("lengths"),
            transform(array_remove(lines, ""), lambda line: xxhash64(line)).alias(
                "hashes"
            ),
        )

    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    doc_key = struct("doc_id", text_checksum().alias("checksum")).alias("doc")
    hashed = with_fields(texts, let(lines, summarise_lines)).select(
        doc_key, "lengths", "hashes"
    )
    fingerprints = apply_arrow_batches(
        lambda hashes, lengths: [_block_fingerprints(hashes, lengths, shortest_block)],
        "clues array<struct<clue long, place long, size long>>",
        "hashes",
        "lengths",
    )
    return with_fields(hashed, fingerprints)


def _block_fingerprints(
    hashes: pa.ListArray, lengths: pa.ListArray, shortest_block: int
) -> pa.ListArray:
    """Fingerprint the shortest valid block starting at each line, and the one ending at it."""
    lines = RaggedArray.from_arrow(hashes, np.uint64)
    lengths = lengths.flatten().to_numpy()
    offsets = sizes_to_offsets(lengths[lengths > 0])
    positions = np.arange(len(lines.values))
    forward_ends = np.searchsorted(offsets, offsets[:-1] + shortest_block)
    backward_starts = (
        np.searchsorted(offsets, offsets[1:] - shortest_block, "right") - 1
    )
    is_new = forward_ends[backward_starts] != positions + 1

    rows = np.repeat(lines.owners(), 2)
    starts = np.column_stack([positions, np.where(is_new, backward_starts, -1)]).ravel()
    ends = np.column_stack([forward_ends, positions + 1]).ravel()
    in_bounds = (starts >= lines.bounds[rows]) & (ends <= lines.bounds[rows + 1])
    rows, starts, sizes = rows[in_bounds], starts[in_bounds], (ends - starts)[in_bounds]
    mixed_hashes = mix64(
        lines.values[concat_ranges(starts, sizes)]
        + concat_ranges(0, sizes).view(np.uint64)
    )
    fingerprints = (
        RaggedArray(mixed_hashes, sizes_to_offsets(sizes)).sums().view(np.int64)
    )
    return nest(
        rows,
        len(lines),
        clue=fingerprints,
        place=starts - lines.bounds[rows],
        size=sizes,
    )


def _find_candidate_sections(hashed: DataFrame, overlap: int) -> DataFrame:
    """For each `doc`, find the `sections` of earlier documents where its fingerprints first occur.

    Adjacent sections share `overlap` lines, the maximum number a fingerprint can span.
    """
    fingerprints = hashed.select("doc", inline("clues"))
    occurrence = struct(col("doc").alias("source"), col("place").alias("home"))
    first_occurrences = (
        fingerprints.groupBy("clue")
        .agg(F.min(occurrence).alias("first"), count("*").alias("times"))
        .where("times > 1")
        .select("clue", "times", "first.*")
    )
    match = expr(f"struct(place, size, home % {SECTION_LINES} AS source_place)")
    candidates = (
        fingerprints.join(first_occurrences.hint("rebalance"), "clue")
        .where("source.doc_id < doc.doc_id")
        .groupBy("doc", "source", expr(f"home div {SECTION_LINES} AS section"))
        .agg(
            F.min("times").alias("rarest"),
            sort_array(collect_set(match)).alias("clues"),
        )
    )
    sections = hashed.selectExpr(
        "*", f"explode(sequence(0, size(hashes) div {SECTION_LINES})) AS section"
    ).selectExpr(
        "doc AS source",
        "section",
        f"slice(hashes, 1 + section * {SECTION_LINES}, {SECTION_LINES + overlap}) AS lines",
    )
    section = struct("rarest", "source.doc_id", "section", "lines", "clues")
    return (
        candidates.join(sections.distinct(), ["source", "section"])
        .groupBy("doc")
        .agg(sort_array(collect_list(section)).alias("sections"))
    )


def _find_duplicate_lines(
    hashed: DataFrame, candidates: DataFrame, shortest_block: int
) -> DataFrame:
    """Return the deletion mask and source ids per affected text, keyed by `doc_id` and `checksum`."""

    def deduplicate_document(
        hashes: list[int], lengths: list[int], sections: list[dict]
    ) -> tuple:
        target = TargetDocument(hashes, lengths, shortest_block)
        source_ids = [
            s["doc_id"]
            for s in sections
            if target.delete_blocks_of(s["lines"], s["clues"])
        ]
        deleted = target.deleted_lines()
        return deleted, sum(deleted), list(dict.fromkeys(source_ids))

    def deduplicate_batch(*columns: pa.Array) -> list:
        return list(
            zip(*map(deduplicate_document, *(column.to_pylist() for column in columns)))
        )

    schema = "deleted array<boolean>, n_deleted_lines long, source_ids array<long>"
    result = apply_arrow_batches(
        deduplicate_batch, schema, "hashes", "lengths", "sections"
    )
    return (
        hashed.join(candidates.hint("rebalance"), "doc")
        .select("doc.*", result.alias("verdict"))
        .select("doc_id", "checksum", "verdict.*")
        .distinct()
    )
