"""Detect near-duplicate documents with SetSketch LSH and verify them on full shingle sets.

1. Documents with identical shingle sets are deduplicated first, so copies add no further work.
2. Sets that match on a full band of registers go into the same bucket.
3. Each bucket member is compared with the bucket's hub, the member with the most collisions. In a
   cluster of near duplicates this is usually the original, which connects it in linear time.
4. The remaining pairs involve members matched to different hubs or to none. They are compared in
   tiles of bounded size, so no bucket is capped or has to fit in a single task. Each tile emits
   only the edges needed to connect it, rather than all matching pairs.

A pair becomes an edge only if it passes both the register likelihood test and an exact Jaccard
check. Until then a `member` is keyed by its text checksum, as different texts may share an id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tillhouse.llm import set_sketch
from tillhouse.llm.arrays import RaggedArray, mix64, concat_ranges, unnest
from tillhouse.llm.frames import (
    apply_arrow_batches,
    select_identified_docs,
    slice_batches,
    stored,
    text_checksum,
    sanitise_text,
    with_fields,
)
from tillhouse.llm.words import SHINGLE_WORDS, Words, shingles
from tillhouse.operators.components import connected_components
from tillhouse.scratch import Scratch

_PAIR_BATCH_SIZE = 4096
_BLOCK_SHINGLES = 1_000_000
_DETAIL_COLUMNS = ("doc_id", "n_shingles", "sketch", "text")


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity `s` is missed with probability `(1 - s**band_registers)**bands`: by
    default 5 in a million at 0.8, and far less above that. `tile_side` does not affect the result.
    """

    shingle_words: int = SHINGLE_WORDS
    percent: int = 80
    bands: int = 40
    band_registers: int = 6
    tile_side: int = 128

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingles(Words.of(texts).hashes, self.shingle_words).distinct()


def near_duplicate_groups(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the cluster. Text is split on ASCII whitespace, with A-Z
    lowercased; a text shorter than a shingle counts as one shingle. Null texts and texts with no
    words never match. A row with a null id is kept and has no component. Rows with the same id
    share a component, and duplicate input rows are preserved.
    """
    output_scratch = Scratch(docs.sparkSession)
    sketches = stored(output_scratch, sketch_documents(docs, rule))
    comparable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    with Scratch(docs.sparkSession) as scratch:
        unique_sets = stored(scratch, _deduplicate_shingle_sets(comparable))
        roots = connected_components(
            _find_duplicate_edges(
                scratch, unique_sets, select_identified_docs(docs), rule
            )
        )
        set_roots = unique_sets.join(
            roots, col("doc_id") == col("node"), "left"
        ).selectExpr("digest", "coalesce(root, doc_id) AS root")
        duplicates = comparable.join(set_roots, "digest").where("root < doc_id")
        duplicates = stored(
            output_scratch,
            duplicates.groupBy("doc_id").agg(F.min("root").alias("root")),
        )
    return sketches.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the earliest document in each cluster, with its columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = near_duplicate_groups(docs, rule)
    duplicate_ids = groups.where("NOT kept").select("doc_id")
    deduplicated = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    # Ids are usually unique, so check them first to avoid another shuffle of the text column.
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        return deduplicated
    return deduplicated.dropDuplicates(["doc_id", "text"])


def sketch_documents(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `checksum` and shingle set `n_shingles`, `digest` and `sketch`."""

    def sketch_batch(texts: pa.Array) -> tuple:
        shingle_sets = rule.sets(texts)
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        registers = set_sketch.sketch(shingle_sets, rule.bands * rule.band_registers)
        return shingle_sets.sizes(), digests, [row.tobytes() for row in registers]

    summary = apply_arrow_batches(
        sketch_batch, "n_shingles long, digest binary, sketch binary", sanitise_text()
    )
    sketches = docs.select(col("doc_id").cast("long"), text_checksum(), summary)
    return sketches.toDF("doc_id", "checksum", "summary").select(
        "doc_id", "checksum", "summary.*"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, taking `doc_id` and `member` from its earliest document."""
    earliest = F.min(struct("doc_id", col("checksum").alias("member"), "sketch"))
    unique_sets = sketches.groupBy("digest", "n_shingles").agg(
        earliest.alias("earliest")
    )
    return unique_sets.select("digest", "n_shingles", "earliest.*")


def _find_duplicate_edges(
    scratch: Scratch, unique_sets: DataFrame, docs: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return enough verified edges (`one`, `other`) to give the same components as all matches."""
    members = stored(scratch, _bucket_members(unique_sets, rule))
    texts = docs.withColumn("member", text_checksum())
    candidates = unique_sets.join(members, "member", "left_semi").join(
        texts, ["doc_id", "member"]
    )
    details = stored(scratch, candidates.select("member", *_DETAIL_COLUMNS).distinct())

    hubs = members.groupBy("band", "bucket").agg(
        F.max(struct("meetings", "member")).alias("hub")
    )
    spokes = members.join(hubs.drop("band"), "bucket").where("member != hub.member")
    hub_pairs = spokes.selectExpr(
        "member AS one", "hub.member AS other", "hub"
    ).distinct()
    hub_edges = stored(scratch, _verify_pairs(hub_pairs, details, rule))

    best_hubs = hub_edges.groupBy(col("one").alias("member")).agg(
        F.max("hub").alias("tied_to")
    )
    labelled = spokes.join(best_hubs, "member", "left").selectExpr(
        "band",
        "bucket",
        "member",
        "n_shingles",
        "coalesce(tied_to.member, member) AS label",
    )
    tile_result = apply_arrow_batches(
        lambda bands, tiles: [_find_edges_in_tiles(bands.to_numpy(), tiles, rule)],
        "links array<struct<one long, other long>>",
        "band",
        "members",
    )
    tile_edges = _build_tiles(labelled, details, rule.tile_side).select(
        inline(tile_result["links"])
    )
    return hub_edges.select("link.*").union(tile_edges)


def _bucket_members(unique_sets: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return each `member` of every LSH `bucket` with at least two members.

    `meetings` measures a member's collisions as the total size of those buckets it belongs to.
    Aggregations by bucket also group by `band`. This forces a separate shuffle for the subsequent
    join, which lets Spark split skewed buckets.
    """
    band_bytes = rule.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    bucket_expr = f"xxhash64(band, substring(sketch, 1 + band * {band_bytes}, {band_bytes})) AS bucket"
    bands = unique_sets.selectExpr(
        "*", f"explode(sequence(0, {rule.bands - 1})) AS band"
    ).selectExpr("band", bucket_expr, "member", "n_shingles")
    shared_buckets = bands.groupBy("band", "bucket").count().where("count > 1")
    collisions = F.sum("count").over(Window.partitionBy("member"))
    return (
        bands.drop("band")
        .join(shared_buckets, "bucket")
        .withColumn("meetings", collisions)
        .drop("count")
    )


def _verify_pairs(
    pairs: DataFrame, details: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Keep the pairs where `one` and `other` are near duplicates, adding their ids as `link`."""

    def verify_batch(left: pa.StructArray, right: pa.StructArray) -> list[np.ndarray]:
        comparator = _PairComparator(pa.concat_arrays([left, right]).flatten(), rule)
        indices = np.arange(2 * len(left)).reshape(2, -1)
        is_match = comparator.plausible(indices)
        is_match[is_match] = [
            comparator.confirms(*pair) for pair in indices.T[is_match].tolist()
        ]
        return [is_match]

    joined = pairs
    for side in ("one", "other"):
        side_details = details.select("member", struct(*_DETAIL_COLUMNS)).toDF(
            side, f"of_{side}"
        )
        joined = joined.join(side_details, side)
    result = apply_arrow_batches(verify_batch, "linked boolean", "of_one", "of_other")
    edge = expr("struct(of_one.doc_id AS one, of_other.doc_id AS other) AS link")
    return with_fields(joined, result).where("linked").select(*pairs.columns, edge)


def _build_tiles(members: DataFrame, details: DataFrame, block_size: int) -> DataFrame:
    """Group `members` into tiles that cover every pair in a bucket with different `label` values.

    Each bucket is hash-partitioned into blocks, with separate blocks for its most common label. A
    tile is a pair of blocks. Pairs of blocks that both hold that label are skipped, so a large,
    already connected cluster needs no internal comparisons. A block has about `block_size` members,
    or fewer if the documents are long.
    """
    label_stats = members.groupBy("band", "bucket", "label").agg(
        count("*").alias("count"), F.max("n_shingles").alias("longest")
    )
    mixed_buckets = (
        label_stats.groupBy("band", "bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "label")).alias("top"),
            least(lit(block_size), ceil(_BLOCK_SHINGLES / F.max("longest"))).alias(
                "room"
            ),
        )
        .where("top.count < size")
        .selectExpr(
            "bucket",
            "top.label AS commonest",
            "if(size <= room, 1, ceil((size - top.count) / room)) AS mixed_blocks",
            "if(size <= room, 0, ceil(top.count / room)) AS pure_blocks",
        )
    )
    block_expr = """if(label = commonest AND pure_blocks > 0,
        mixed_blocks + pmod(xxhash64(member), pure_blocks), pmod(xxhash64(member), mixed_blocks))"""
    paired_blocks_expr = (
        "sequence(0, mixed_blocks + if(block < mixed_blocks, pure_blocks, 0) - 1)"
    )
    member = struct(
        "label", expr("int(sign(block - facing)) AS side"), *_DETAIL_COLUMNS
    )
    return (
        members.drop("n_shingles")
        .join(mixed_buckets, "bucket")
        .join(details, "member")
        .withColumn("block", expr(block_expr))
        .withColumn("facing", explode(expr(paired_blocks_expr)))
        .groupBy(
            "band", "bucket", least("block", "facing"), greatest("block", "facing")
        )
        .agg(collect_list(member).alias("members"))
    )


def _find_edges_in_tiles(
    bands: np.ndarray, tiles: pa.ListArray, rule: NearDedupConfig
) -> list[list]:
    """Return the edges of a spanning forest over each tile's labels.

    Even a dense tile yields fewer edges than it has members. A pair is compared only in its first
    shared band, and only if it is not already connected.
    """
    tile_ids, (labels, sides, *details) = unnest(tiles)
    labels = labels.to_numpy()
    sides = sides.to_numpy()
    comparator = _PairComparator(details, rule)
    indices = np.arange(len(tile_ids))
    n_following = np.searchsorted(tile_ids, tile_ids, "right") - indices - 1
    pairs = np.stack(
        [np.repeat(indices, n_following), concat_ranges(indices + 1, n_following)]
    )
    pairs = pairs[
        :, (labels[pairs[0]] != labels[pairs[1]]) & (sides[pairs].sum(0) == 0)
    ]
    pairs = pairs[:, comparator.first_shared_band(pairs) == bands[tile_ids[pairs[0]]]]

    edges = [[] for _ in bands]
    nodes = list(zip(tile_ids.tolist(), labels.tolist()))
    components = {node: {node} for node in nodes}
    for left, right in pairs.T[comparator.plausible(pairs)].tolist():
        left_component = components[nodes[left]]
        right_component = components[nodes[right]]
        if left_component is not right_component and comparator.confirms(left, right):
            edges[tile_ids[left]].append((comparator.ids[left], comparator.ids[right]))
            left_component |= right_component
            components |= dict.fromkeys(right_component, left_component)
    return edges


class _PairComparator:
    """Compare documents using their `_DETAIL_COLUMNS`. Pairs are index arrays of shape (2, n)."""

    def __init__(self, details: list[pa.Array], rule: NearDedupConfig):
        ids, sizes, sketches, texts = details
        self.ids = ids.to_pylist()
        flat_registers = np.frombuffer(
            b"".join(sketches.to_numpy(False)), set_sketch.REGISTER_DTYPE
        )
        self._registers = flat_registers.reshape(len(sizes), -1)
        self._rule, self._sizes = rule, sizes.to_numpy()
        self._sets = [
            shingle_set
            for batch in slice_batches([texts])
            for shingle_set in rule.sets(batch)
        ]

    def first_shared_band(self, pairs: np.ndarray) -> np.ndarray:
        by_band = self._registers.reshape(len(self._sizes), self._rule.bands, -1)
        band_hashes = by_band @ mix64(
            np.arange(1, 1 + self._rule.band_registers, dtype=np.uint64)
        )
        return _map_pair_batches(
            lambda batch: np.equal(*band_hashes[batch]).argmax(1), pairs
        )

    def plausible(self, pairs: np.ndarray) -> np.ndarray:
        def may_reach_threshold(batch: np.ndarray) -> np.ndarray:
            comparison = set_sketch.RegisterComparison.of(
                *self._registers[batch], *self._sizes[batch]
            )
            return comparison.may_reach(self._rule.percent / 100)

        return _map_pair_batches(may_reach_threshold, pairs)

    def confirms(self, left: int, right: int) -> bool:
        combined = np.concatenate((self._sets[left], self._sets[right]))
        combined.sort()
        n_shared = np.count_nonzero(combined[1:] == combined[:-1])
        return n_shared > 0 and 100 * n_shared >= self._rule.percent * (
            len(combined) - n_shared
        )


def _map_pair_batches(
    func: Callable[[np.ndarray], np.ndarray], pairs: np.ndarray
) -> np.ndarray:
    batches = np.array_split(pairs, 1 + pairs.shape[1] // _PAIR_BATCH_SIZE, axis=1)
    return np.concatenate([func(batch) for batch in batches])
