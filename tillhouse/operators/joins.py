"""Joins for incremental loads, upserts and lookups on skewed keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def join_aggregate(df: DataFrame, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join an aggregate with one row per key onto a DataFrame whose keys may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on
    the join keys is already partitioned by them, so a rebalance hint forces that shuffle.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), "left")


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not yet stored, for an insert-only load."""
    return incoming.join(stored.select(*keys), list(keys), "left_anti")


def join_for_merge(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on `keys`, returning `stored` and `incoming` structs and a merge `action`."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.select(*keys, struct(*value_cols).alias(alias))

    action = when(isnull("stored"), INSERTED).when(isnull("incoming"), KEPT)
    return (
        pack_values(stored, "stored")
        .join(pack_values(incoming, "incoming"), list(keys), "full")
        .withColumn("action", action.otherwise(UPDATED))
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    overwrite: Collection[str] = (),
) -> DataFrame:
    """Merge `incoming` into `stored` and return the result with the `action` taken on each row.

    New keys are inserted. For existing keys only the `overwrite` columns are updated, even if
    the incoming value is null. Keys must be unique on each side.
    """

    def merge_column(name: str) -> Column:
        use_incoming = isnotnull("incoming") if name in overwrite else isnull("stored")
        return when(use_incoming, col(f"incoming.{name}")).otherwise(
            col(f"stored.{name}")
        )

    columns = [
        name if name in keys else merge_column(name).alias(name)
        for name in stored.columns
    ]
    return join_for_merge(stored, incoming, keys).select(*columns, "action")
