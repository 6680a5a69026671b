"""Shared Spark helpers for the operators: Arrow UDFs, derived columns, counting and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.scratch import Scratch

SLICE_BYTES = 1 << 19

# Fixed processing overhead per row, even for an empty one.
_ROW_BYTES = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_checksum() -> Column:
    """Return a hash of the text, used to distinguish rows with the same id."""
    return xxhash64(sanitise_text())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), body)[0]


def select_identified_docs(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitised `text` for comparison, dropping rows with a null id."""
    return docs.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct is wrapped in `explode`, since Spark would otherwise inline it into every downstream
    filter.
    """
    temp_col = unique_column_name(rows, "fields")
    exploded_df = rows.select("*", explode(array(struct)).alias(temp_col))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_evidence(
    docs: DataFrame,
    evidence: DataFrame,
    derive_fields: Callable[[Column], Column],
    **join_keys: Column,
) -> DataFrame:
    """Left-join `evidence` to the documents and add the fields returned by `derive_fields`.

    The join is on `doc_id` plus any extra `join_keys`. `derive_fields` receives the matching
    evidence row as a struct, or null if there is no match.
    """
    temp_col = unique_column_name(docs, "evidence")
    packed_df = evidence.select(F.struct("*").alias(temp_col))
    join_keys = {"doc_id": col("doc_id").cast("long"), **join_keys}
    joined_df = docs.join(
        packed_df,
        [doc_key == col(temp_col)[name] for name, doc_key in join_keys.items()],
        "left",
    )
    return with_fields(joined_df, derive_fields(col(temp_col))).drop(temp_col)


def stored(scratch: Scratch, rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    # Only the call that enables the setting disables it, so concurrent steps never leave it on.
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return scratch.materialize(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], most_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Split batches on row boundaries to bound the size of the arrays derived from them.

    A slice exceeds `most_bytes` only if it consists of a single row.
    """
    for batch in batches:
        if len(batch) > 1 and batch.nbytes + _ROW_BYTES * len(batch) > most_bytes:
            middle = len(batch) // 2
            yield from slice_batches([batch[:middle], batch[middle:]], most_bytes)
        elif len(batch):
            yield batch


def apply_arrow_batches(
    batch_fn: Callable[..., Sequence[Any]],
    schema: str,
    *columns: Column | str,
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF and return a struct column with the given DDL `schema`.

    `batch_fn` takes one Arrow array per input column and returns one sequence per output field.
    """
    return_type = DataType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, most_bytes):
            outputs = zip(batch_fn(*batch.flatten()), arrow_fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in outputs]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return arrow_udf(process_batches, return_type)(F.struct(*columns))


def distributed_bincount(
    rows: DataFrame, bucket_fn: Callable[..., np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count occurrences of each bucket index that `bucket_fn` computes from the columns of `rows`.

    Counts are pre-aggregated per partition and then summed by Spark, so at most `num_buckets`
    counts are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, bucket_fn(*batch.columns), 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": nonzero_buckets, "times": counts[nonzero_buckets]}
        )

    partial_counts_df = rows.mapInArrow(count_partition, "slot long, times long")
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["slot"].to_numpy()] = totals["times"].to_numpy()
    return counts


def sample_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct rows by hash, so the result is independent of row order."""
    row_hash = xxhash64(*rows.columns)
    modulus = max(1, rows.count() // (2 * size))
    return (
        rows.where(pmod(row_hash, lit(modulus)) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )
