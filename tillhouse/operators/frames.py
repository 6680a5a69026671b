"""Helpers for creating small DataFrames and collecting scalar values to the driver."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, e.g. a log record, that needs no Python worker.

    `schema` is a DDL string. Missing fields are null; fields not in the schema are ignored.
    """
    records = list(rows)
    json_literal = lit(json.dumps({"rows": records}, default=str))
    parsed = from_json(
        json_literal, f"rows array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    df = spark.range(1, numPartitions=1).select(inline(parsed["rows"]))
    # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins with it.
    return df if records else df.limit(0)


def get_max_value(df: DataFrame, column: str) -> Any:
    """Return the maximum value of a column, or None if it has no non-null values.

    A filter on the collected value is pushed down to the Parquet scan, unlike one on a subquery.
    """
    return df.agg(F.max(column)).first()[0]
