"""Read Parquet files with schema drift: column names, order and types may vary by file."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, udf

MAX_CONCURRENT_LOOKUPS = 16


def read_by_schema(
    spark: SparkSession, root: str, uris: Sequence[str]
) -> list[DataFrame]:
    """Group the files under `root` by schema and return one DataFrame per distinct schema.

    By default, Spark applies one file's schema to all files and reads missing columns as null.
    """

    def read_files(group: list[str], schema=None) -> DataFrame:
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in group]
        partition_options = (
            {"basePath": root} if "=" in group[0] and len(uris) > 1 else {}
        )
        return spark.read.load(paths, "parquet", schema, **partition_options)

    within_limit = len(uris) <= MAX_CONCURRENT_LOOKUPS
    groups = (
        [[uri] for uri in uris]
        if within_limit
        else _group_by_footer_schema(spark, uris)
    )
    uris_by_schema = defaultdict(list)
    with ThreadPoolExecutor(MAX_CONCURRENT_LOOKUPS) as pool:
        for group, schema in zip(
            groups, pool.map(lambda g: read_files(g[:1]).schema, groups)
        ):
            uris_by_schema[schema] += group
    return [read_files(group, schema) for schema, group in uris_by_schema.items()]


def _group_by_footer_schema(
    spark: SparkSession, uris: Sequence[str]
) -> list[list[str]]:
    """Group files by footer schema in one job. A file PyArrow cannot open gets its own group."""

    @udf("string", useArrow=False)
    def read_footer_schema(uri: str) -> str:
        try:
            schema = pq.read_metadata(re.sub("^s3[an]:", "s3:", uri)).schema
        except (OSError, pa.ArrowException):
            return uri
        return str(
            [
                (field.path, field.physical_type, str(field.logical_type))
                for field in schema
            ]
        )

    uris_df = spark.createDataFrame(pa.table({"uri": uris}))
    repartitioned_df = uris_df.repartition(
        min(len(uris), spark.sparkContext.defaultParallelism)
    )
    groups = defaultdict(list)
    for uri, digest in repartitioned_df.select(
        "uri", md5(read_footer_schema("uri"))
    ).collect():
        groups[digest].append(uri)
    return list(groups.values())
