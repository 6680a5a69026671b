"""Parquet streaming sources for watching a folder or replaying a stored table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.scratch import Scratch
from tillhouse.sources.schemas import TableSpec, to_ddl
from tillhouse.sources.warehouse import Warehouse, export_path
from tillhouse.streaming.job import StreamJob

REPLAY_BATCHES = 3
MAX_COPIED_BYTES = 32 << 20

_FILES_PER_BATCH = 4


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `folder`."""
    return spark.readStream.load(
        folder, "parquet", schema, **file_stream_options(files_per_batch)
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return options for a file stream source.

    `maxFileAge` is raised because by default Spark skips new files with week-old timestamps.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return {"maxFileAge": "36500d", **rate_limit_options}


def replay_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    num_batches: int = REPLAY_BATCHES,
    most_copied_bytes: int = MAX_COPIED_BYTES,
) -> DataFrame:
    """Stream a table from the warehouse in `folder` in about `num_batches` micro-batches.

    Files are read in place, unless the table is small and has too few of them. In that case it is
    first copied into more files, preserving the stored order and avoiding a shuffle.
    """

    def read_in_batches(
        path: str, columns: Mapping[str, str], **options: bool
    ) -> DataFrame:
        input_files = spark.read.load(
            path, "parquet", to_ddl(columns), **options
        ).inputFiles()
        options |= file_stream_options(ceil(len(input_files) / num_batches))
        # A file stream source accepts a single file only as a glob pattern.
        parent, _, name = path.rpartition("/")
        if any(file.endswith(f"/{name}") for file in input_files):
            path = f"{parent}/{{{name}}}"
        return spark.readStream.load(path, "parquet", to_ddl(columns), **options)

    warehouse = Warehouse(spark, folder)
    table = warehouse.table(spec)
    target_file_count = num_batches * _FILES_PER_BATCH
    df = table.read()
    if (
        len(df.inputFiles()) < target_file_count
        and table.size_in_bytes() <= most_copied_bytes
    ):
        path = Scratch(spark).new_path()
        df.write.option(
            "maxRecordsPerFile", ceil(df.count() / target_file_count)
        ).parquet(path)
        return read_in_batches(path, dict(df.dtypes))

    export_location = export_path(warehouse.home(), spec)
    locations = table.locations()
    streams = (
        [read_in_batches(export_location, spec.columns)]
        if export_location in locations
        else []
    )
    if write_names := [
        path.rpartition("/")[2] for path in locations if path != export_location
    ]:
        writes_glob = f"{table.folder}/{{{','.join(write_names)}}}"
        streams.append(
            read_in_batches(writes_glob, spec.stored_columns, recursiveFileLookup=True)
        )
    return reduce(DataFrame.unionByName, streams)


def run_replay_job(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    job_factory: Callable[[Warehouse, DataFrame], StreamJob],
) -> Warehouse:
    """Run a job on a `replay_table` stream in a trial warehouse, and return that warehouse."""
    warehouse = Warehouse.trial(spark, folder)
    job_factory(warehouse, replay_table(spark, folder, spec)).try_out()
    return warehouse
