"""Find the earliest document and the occurrence count for each hashed key of each text.

Shuffling one row per key would cost far more than computing the key, so keys are packed as binary.
Texts are grouped into bundles. Each bundle pre-aggregates its keys and shuffles the partial stats
to hash buckets; each bucket merges them and returns totals for keys found in multiple documents.
A bundle emits one record per key however often it occurs, so hot keys do not skew the buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, spark_partition_id

from tillhouse.llm.arrays import sizes_to_offsets, argsort_hashes
from tillhouse.llm.frames import slice_batches, stored
from tillhouse.scratch import Scratch

_GROUP_KEYS = 1 << 18
_BUCKETS_PER_TASK = 4
_KEY_STATS_DTYPES = (np.uint64, np.int32, np.int64, np.int64, np.bool_)


class Entries(NamedTuple):
    """Numeric records in columnar form: their row indices (ascending) and their field arrays."""

    rows: np.ndarray
    fields: Sequence[np.ndarray]

    @classmethod
    def unpacked(
        cls, blobs: pa.Array | pa.ChunkedArray, kinds: Sequence[type]
    ) -> Entries:
        offsets = sizes_to_offsets(
            [np.dtype(dtype).itemsize for dtype in kinds]
        ).tolist()
        parts = [
            np.frombuffer(blob, np.uint8).reshape(offsets[-1], -1)
            for blob in blobs.to_pylist()
        ]
        planes = np.concatenate([np.empty((offsets[-1], 0), np.uint8), *parts], axis=1)
        fields = (
            np.stack(planes[start:end], axis=1) for start, end in pairwise(offsets)
        )
        rows = np.repeat(np.arange(len(parts)), [part.shape[1] for part in parts])
        return cls(
            rows, [field.ravel().view(dtype) for field, dtype in zip(fields, kinds)]
        )

    def packed(self, row_count: int, kinds: Sequence[type]) -> pa.BinaryArray:
        """Serialize each row's records, splitting fields into byte planes to compress better."""
        fields = (
            field.astype(dtype) for field, dtype in zip(self.fields, kinds, strict=True)
        )
        planes = [
            plane for field in fields for plane in field[:, None].view(np.uint8).T
        ]
        planes, bounds = np.stack(planes), np.searchsorted(
            self.rows, np.arange(row_count + 1)
        )
        blobs = (
            np.ascontiguousarray(planes[:, start:end])
            for start, end in pairwise(bounds)
        )
        return pa.array([blob.tobytes() for blob in blobs], pa.binary())

    def take(self, indices: np.ndarray) -> Entries:
        return Entries(self.rows[indices], [field[indices] for field in self.fields])


class KeyStats(NamedTuple):
    """Each key's first position (`place`) in its `earliest` document, and its count (`times`)."""

    key: np.ndarray
    place: np.ndarray
    earliest: np.ndarray
    times: np.ndarray
    is_shared: np.ndarray

    def take(self, indices: np.ndarray) -> KeyStats:
        return KeyStats(*(field[indices] for field in self))


def find_shared_keys(
    texts: DataFrame,
    scratch: Scratch,
    *,
    labels: Sequence[str],
    entries_of: Callable[[pa.RecordBatch], Entries],
    kinds: Sequence[type],
    conclude: Callable[[pa.Table, Entries, np.ndarray, KeyStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Find keys shared by multiple `doc_id`s and map them to rows of `schema` with `conclude`.

    `entries_of` extracts a batch's entries with dtypes `kinds`: a 64-bit hash, its position, and
    any extra fields. `conclude` receives a bundle's `labels` columns (all of type long, including
    `doc_id`), all its entries, the indices of those with a shared key, and their global key stats.
    """

    def finalize_bundle(bundle: pa.Table, shared_stats: pa.Table) -> pa.Table:
        entries = Entries.unpacked(bundle["entries"], kinds)
        stats = KeyStats(
            *Entries.unpacked(shared_stats["tallies"], _KEY_STATS_DTYPES).fields
        )
        stats_idx = (
            pc.index_in(entries.fields[0], pa.array(stats.key)).fill_null(-1).to_numpy()
        )
        shared_idx = np.flatnonzero(stats_idx >= 0)
        return conclude(
            bundle.select(labels),
            entries,
            shared_idx,
            stats.take(stats_idx[shared_idx]),
        )

    bundles = stored(scratch, _assign_bundles(texts, labels, entries_of, kinds))
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_count = bundles.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(key_count // _GROUP_KEYS + 1, _BUCKETS_PER_TASK * num_partitions)
    shared_stats_df = stored(
        scratch, _aggregate_shared_keys(_compute_key_stats(bundles, kinds, num_buckets))
    )
    cogrouped = bundles.groupBy("bundle").cogroup(shared_stats_df.groupBy("bundle"))
    return cogrouped.applyInArrow(finalize_bundle, schema)


def _assign_bundles(
    texts: DataFrame,
    labels: Sequence[str],
    entries_of: Callable[[pa.RecordBatch], Entries],
    kinds: Sequence[type],
) -> DataFrame:
    """Pack and count each text's `entries` and assign a `bundle`. Drop texts with no entries."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_offset = 0
        for batch in slice_batches(batches):
            entries = entries_of(batch)
            sizes = np.bincount(entries.rows, minlength=len(batch))
            columns = {
                **{name: batch[name] for name in labels},
                "bundle": (entry_offset + sizes_to_offsets(sizes)[:-1]) // _GROUP_KEYS,
                "size": sizes,
                "entries": entries.packed(len(batch), kinds),
            }
            entry_offset += len(entries.rows)
            yield pa.record_batch(columns).filter(sizes > 0)

    long_fields = ", ".join(f"{name} long" for name in [*labels, "bundle", "size"])
    bundle_id = shiftleft(spark_partition_id().cast("long"), 32) + col("bundle")
    return texts.mapInArrow(pack_batches, f"{long_fields}, entries binary").withColumn(
        "bundle", bundle_id
    )


def _compute_key_stats(
    bundles: DataFrame, kinds: Sequence[type], num_buckets: int
) -> DataFrame:
    """Pre-aggregate key stats by `bundle` and `bucket`, separately for each Arrow batch."""

    def aggregate_chunk(chunk: pa.RecordBatch, bundle_id: int) -> pa.RecordBatch:
        rows, (keys, positions, *_) = Entries.unpacked(chunk["entries"], kinds)
        ids = chunk["doc_id"].to_numpy()[rows]
        stats, _ = _merge_key_stats(
            KeyStats(keys, positions, ids, np.ones_like(ids), np.zeros(len(ids), bool))
        )
        bucket = ((stats.key >> 32) * num_buckets >> 32).view(np.int64)
        is_start = np.diff(bucket, prepend=-1) > 0
        blobs = Entries(np.cumsum(is_start) - 1, stats).packed(
            is_start.sum(), _KEY_STATS_DTYPES
        )
        return pa.record_batch(
            {
                "bundle": np.full(len(blobs), bundle_id),
                "bucket": bucket[is_start],
                "tallies": blobs,
            }
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundle_ids = batch["bundle"].to_numpy()
            for start, end in pairwise(
                np.flatnonzero(np.diff(bundle_ids, prepend=-1, append=-1))
            ):
                yield aggregate_chunk(batch[start:end], bundle_ids[start])

    schema = "bundle long, bucket long, tallies binary"
    return bundles.select("bundle", "doc_id", "entries").mapInArrow(
        aggregate_batches, schema
    )


def _aggregate_shared_keys(stats_df: DataFrame) -> DataFrame:
    """Merge the partial stats and return the global stats of each bundle's shared keys."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        rows, fields = Entries.unpacked(bucket["tallies"], _KEY_STATS_DTYPES)
        totals, inverse = _merge_key_stats(KeyStats(*fields))
        shared_idx = np.flatnonzero(totals.is_shared[inverse])
        blobs = Entries(rows[shared_idx], totals.take(inverse[shared_idx])).packed(
            len(bucket), _KEY_STATS_DTYPES
        )
        shared_stats = pa.table({"bundle": bucket["bundle"], "tallies": blobs})
        return shared_stats.filter(pc.binary_length(blobs).to_numpy() > 0)

    return stats_df.groupBy("bucket").applyInArrow(
        merge_bucket, "bundle long, tallies binary"
    )


def _merge_key_stats(stats: KeyStats) -> tuple[KeyStats, np.ndarray]:
    """Return one merged record per key, sorted by key, and the output index of each input."""
    order = argsort_hashes(stats.key)
    keys = stats.key[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new) - 1
    dup_idx = order[~is_new]
    totals = stats.take(order[is_new])
    dups = stats.take(dup_idx)
    target_idx = inverse[dup_idx]

    totals.is_shared[
        target_idx[dups.is_shared | (dups.earliest != totals.earliest[target_idx])]
    ] = True
    totals.place[target_idx[dups.earliest < totals.earliest[target_idx]]] = np.iinfo(
        np.int32
    ).max
    np.minimum.at(totals.earliest, target_idx, dups.earliest)
    is_earliest = dups.earliest == totals.earliest[target_idx]
    np.minimum.at(totals.place, target_idx[is_earliest], dups.place[is_earliest])
    np.add.at(totals.times, target_idx, dups.times)
    return totals, inverse
