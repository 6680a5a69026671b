"""Tables updated incrementally by streaming queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table to which each micro-batch appends only its changed rows.

    Reads return the latest revision per key, so writing a batch is idempotent. Once there are
    `fold_after` revisions they are compacted into one, which bounds the cost of a read.
    """

    name: str
    keys: Mapping[str, str]
    values: Mapping[str, str]
    fold_after: int = 50

    @property
    def spec(self) -> TableSpec:
        columns = {**self.keys, **self.values, "revision": "bigint"}
        return TableSpec(self.name, columns, of_stream=True)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest values for each key."""
        latest_values = (max_by(name, "revision").alias(name) for name in self.values)
        return (
            warehouse.table(self.spec)
            .read_or_empty()
            .groupBy(*self.keys)
            .agg(*latest_values)
        )

    def update(self, warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
        """Upsert rows by appending a new revision, and return them as stored."""
        table = warehouse.table(self.spec)
        revision = lit(table.next_write_number())
        stored_df = table.append(updates_df.withColumn("revision", revision))
        if table.folder_count() >= self.fold_after:
            table.replace(self.read(warehouse).withColumn("revision", revision))
        return stored_df

    def fed_by(self, warehouse: Warehouse, aggregated_df: DataFrame) -> StreamJob:
        """Build a job that keeps this table in sync with a streaming aggregation on its keys."""
        return StreamJob(
            warehouse,
            self.name,
            aggregated_df,
            lambda batch_df, _: self.update(warehouse, batch_df),
        )
