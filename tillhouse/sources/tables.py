"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to its own folder and is committed once a numbered version file references it::

    dim_customer/write=00000001-full-5f2c09d1/
    dim_customer/write=00000002-append-b7e410aa/
    dim_customer/_versions/2

The latest version file lists the table's folders: the last full write and all later writes. Until
the first full write, the table's origin provides the base data. Nothing is overwritten or deleted,
so readers see a consistent snapshot and a job can replace a table that it is reading. Writes use
optimistic concurrency control: on a conflict, the second job fails instead of undoing the first.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from tillhouse import files
from tillhouse.functions.dates import (
    DayRange,
    Days,
    day_literal,
    month_start,
    time_literal,
    utc_now,
)
from tillhouse.operators.frames import get_max_value, create_literal_df
from tillhouse.sources.schemas import TableSpec, build_cast_exprs, to_ddl

MAX_APPENDS = 100

_FULL = "full"
_APPEND = "append"
_MERGED = "merged"
_UPDATE = "update"
_MONTH_PARTITION_COLUMN = "stored_month"


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that has never been written."""


class WriteConflictError(RuntimeError):
    """Raised when another job commits to a table between this job's read and write."""


class _TableVersion(NamedTuple):
    """A version manifest: the write folders, and the last labelled append keyed by its label."""

    number: int
    writes: list[str]
    labelled: dict[str, str]

    def of_kind(self, *write_types: str) -> list[str]:
        return [name for name in self.writes if name.split("-")[1] in write_types]


class ParquetExport:
    """A read-only table stored as a plain Parquet file or folder."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path

    def parts(self, days: Days | None = None) -> list[DataFrame]:
        """Return the whole export, ignoring `days` because it is unknown how its rows were dated."""
        if not files.exists(self.spark, self.path):
            return []
        columns = self.spec.columns
        return [
            self.spark.read.schema(to_ddl(columns))
            .parquet(self.path)
            .selectExpr(*columns)
        ]

    def locations(self) -> list[str]:
        return [self.path] if files.exists(self.spark, self.path) else []


class Table:
    """A versioned warehouse table."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folder: str,
        origin: Table | ParquetExport,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self._origin = origin
        self._version_read: int | None = None

    def parts(self, days: Days | None = None) -> list[DataFrame]:
        """Return the DataFrames that make up the table, or an empty list if it does not exist."""
        version = self._version()
        self._version_read = version.number
        parts = [] if version.of_kind(_FULL) else self._origin.parts(days)
        if insert_writes := version.of_kind(_FULL, _APPEND, _MERGED):
            parts.append(self._scan(insert_writes, days))
        if update_writes := version.of_kind(_UPDATE):
            latest_df = self._newest_rows(update_writes)
            parts = [
                *(part.join(latest_df, self.spec.key, "left_anti") for part in parts),
                latest_df,
            ]
        return parts

    def pinned(self) -> Table:
        """Pin the version, as a read does, so the next write fails if another job commits first."""
        self._version_read = self._version().number
        return self

    def locations(self) -> list[str]:
        """Return the paths of the export and the write folders that a read scans."""
        version = self._version()
        origin_paths = [] if version.of_kind(_FULL) else self._origin.locations()
        return origin_paths + [f"{self.folder}/{name}" for name in version.writes]

    def size_in_bytes(self) -> int:
        return sum(files.size_in_bytes(self.spark, path) for path in self.locations())

    def exists(self) -> bool:
        return bool(self.locations())

    def read(self, days: Days | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes.

        `days` is a pruning hint, not an exact filter: rows with a null date and rows from an
        export are always returned.
        """
        parts = self.parts(days)
        if not parts:
            raise MissingTableError(
                f"There is no table {self.spec.name} at {self.folder}"
            )
        return reduce(DataFrame.unionByName, parts)

    def read_or_empty(self, days: Days | None = None) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        parts = self.parts(days) or [
            create_literal_df(self.spark, [], to_ddl(self.spec.columns))
        ]
        return reduce(DataFrame.unionByName, parts)

    def latest_day(self) -> date | None:
        """Return a date-partitioned table's maximum date, pruning all but the latest partition."""
        patterns = (
            f"{path}/{_MONTH_PARTITION_COLUMN}=[0-9]*" for path in self.locations()
        )
        folders = (
            folder
            for pattern in patterns
            for folder in files.matching(self.spark, pattern)
        )
        months = [date.fromisoformat(folder.rpartition("=")[2]) for folder in folders]
        days = DayRange.of_month(max(months)) if months else None
        return get_max_value(self.read(days), self.spec.dated_by)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's stored schema."""
        return create_literal_df(self.spark, [], to_ddl(self.spec.stored_columns))

    def append(
        self, df: DataFrame, label: str | None = None, in_day_order: bool = False
    ) -> DataFrame:
        """Append rows, creating the table if needed, and return them as stored.

        `label` is an idempotency key: the write is skipped if it matches the last labelled append.
        Set `in_day_order` for rows already sorted by date, to skip the shuffle by month.
        """
        if label and (existing_write := self._version().labelled.get(label)):
            return self._scan([existing_write])
        return self._write(df, _APPEND, label, in_day_order)

    def create_if_missing(self) -> None:
        if not self.exists():
            self.append(self.no_rows())

    def update(self, df: DataFrame) -> None:
        """Upsert rows by the table's `key`, without rewriting existing data."""
        self._write(df, _UPDATE)

    def replace(
        self,
        df: DataFrame,
        in_day_order: bool = False,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `df`, and return the rows as stored.

        `check` validates the stored rows before the commit. If it raises, the table is unchanged.
        """
        return self._write(df, _FULL, in_day_order=in_day_order, check=check)

    def with_serial(self, df: DataFrame) -> DataFrame:
        """Assign new, monotonically increasing ids to rows that are about to be written.

        Each partition has its own id range, so a retried task cannot duplicate another task's ids.
        """
        ids = monotonically_increasing_id() + self.next_serial()
        return df.withColumn(self.spec.serial, ids)

    def next_serial(self) -> int:
        """Return an id greater than all stored ids.

        Ids only increase, so scanning the latest write is usually enough.
        """
        latest_write = self._version().writes[-1:]
        max_id = (
            get_max_value(self._scan(latest_write), self.spec.serial)
            if latest_write
            else None
        )
        if max_id is None:
            max_id = get_max_value(self.read_or_empty(), self.spec.serial)
        return 1 if max_id is None else max_id + 1

    def next_write_number(self) -> int:
        return self._version().number + 1

    def folder_count(self) -> int:
        """Return the number of write folders that a read has to scan."""
        return len(self._version().writes)

    def compact(self, most_appends: int = MAX_APPENDS) -> None:
        """Compact the table if its update or append count exceeds `most_appends`.

        Too many updates trigger a full rewrite. Otherwise only unmerged appends are compacted,
        so no appended row is merged twice.
        """
        version = self._version()
        if len(version.of_kind(_UPDATE)) > most_appends:
            self.replace(self.read())
        elif len(append_writes := version.of_kind(_APPEND)) > most_appends:
            self._version_read = version.number
            self._write(self._scan(append_writes), _MERGED)

    def superseded_folders(self) -> list[str]:
        """List replaced, merged or orphaned folders. Only readers of older snapshots need any."""
        version = self._version()
        referenced_writes = {*version.writes, *version.labelled.values()}
        next_write_prefix = f"write={version.number + 1:08d}"
        paths = files.matching(self.spark, f"{self.folder}/write=*")
        named_paths = ((path.rpartition("/")[2], path) for path in paths)
        return [
            path
            for name, path in named_paths
            if name < next_write_prefix and name not in referenced_writes
        ]

    def _version(self) -> _TableVersion:
        version_number = files.find_last_file_number(
            self.spark, f"{self.folder}/_versions"
        )
        if not version_number:
            return _TableVersion(0, [], {})
        manifest_json = files.read_text(
            self.spark, f"{self.folder}/_versions/{version_number}"
        )
        return _TableVersion(**json.loads(manifest_json))

    def _scan(self, writes: Sequence[str], days: Days | None = None) -> DataFrame:
        columns = self.spec.stored_columns
        partition_columns = (
            {_MONTH_PARTITION_COLUMN: "date"} if self.spec.dated_by else {}
        )
        df = (
            self.spark.read.schema(to_ddl({**columns, **partition_columns}))
            .option("basePath", self.folder)
            .parquet(*(f"{self.folder}/{name}" for name in writes))
        )
        if self.spec.dated_by and days is not None:
            df = df.where(self._may_hold(sorted(days)))
        return df.selectExpr(*columns)

    def _newest_rows(self, update_writes: Sequence[str]) -> DataFrame:
        latest_row = max_by(struct(*self.spec.columns), "_metadata.file_path").alias(
            "row"
        )
        return (
            self._scan(update_writes)
            .groupBy(self.spec.key)
            .agg(latest_row)
            .select("row.*")
        )

    def _may_hold(self, days: list[date]) -> Column:
        """Build a predicate that prunes month partitions and row groups to those covering `days`."""
        if not days:
            return isnull(_MONTH_PARTITION_COLUMN)
        months = [
            day_literal(month) for month in sorted({day.replace(day=1) for day in days})
        ]
        return (
            isnull(_MONTH_PARTITION_COLUMN) | col(_MONTH_PARTITION_COLUMN).isin(months)
        ) & (
            isnull(self.spec.dated_by)
            | DayRange(days[0], days[-1]).holds(self.spec.dated_by)
        )

    def _write(
        self,
        df: DataFrame,
        write_type: str,
        label: str | None = None,
        in_day_order: bool = False,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        current_version = self._version()
        pinned_number = self._version_read
        next_number = 1 + (
            current_version.number if pinned_number is None else pinned_number
        )
        write_name = f"write={next_number:08d}-{write_type}-{uuid4().hex[:8]}"
        self._store(df, f"{self.folder}/{write_name}", in_day_order)
        stored_df = self._scan([write_name])
        if check:
            check(stored_df)

        superseded = {
            _FULL: current_version.writes,
            _MERGED: current_version.of_kind(_APPEND),
        }.get(write_type, [])
        writes = [
            *(write for write in current_version.writes if write not in superseded),
            write_name,
        ]
        self._commit(
            _TableVersion(
                next_number,
                writes,
                {label: write_name} if label else current_version.labelled,
            )
        )
        return stored_df

    def _commit(self, version: _TableVersion) -> None:
        path = f"{self.folder}/_versions/{version.number}"
        try:
            files.create_text_atomic(self.spark, path, json.dumps(version._asdict()))
        except FileExistsError as error:
            raise WriteConflictError(
                f"Another job has written to {self.folder}"
            ) from error
        self._version_read = None

    def _store(self, df: DataFrame, path: str, in_day_order: bool) -> None:
        spec, input_columns = self.spec, df.columns
        partition_columns = [_MONTH_PARTITION_COLUMN] if spec.dated_by else []
        if spec.dated_by:
            df = df.withColumn(_MONTH_PARTITION_COLUMN, month_start(spec.dated_by))
            # Rebalancing coalesces a small month into one file and splits a large one across tasks.
            df = df if in_day_order else df.hint("rebalance", _MONTH_PARTITION_COLUMN)
            df = df.sortWithinPartitions(_MONTH_PARTITION_COLUMN, spec.dated_by)
        if spec.serial and spec.serial not in input_columns:
            df = self.with_serial(df)
        if spec.stamped and spec.stamped not in input_columns:
            df = df.withColumn(spec.stamped, time_literal(utc_now()))
        for name in spec.defaults.keys() - input_columns:
            df = df.withColumn(name, lit(spec.defaults[name]))
        typed_df = df.selectExpr(
            *build_cast_exprs(spec.stored_columns), *partition_columns
        )
        typed_df.write.parquet(
            path, mode="errorifexists", partitionBy=partition_columns or None
        )
