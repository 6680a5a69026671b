"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import TempDirectory


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


class Scratch:
    """A private directory for intermediate tables, deleted on exit if used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = TempDirectory(spark, f"{get_scratch_root(spark)}/tillhouse")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"

    def materialize(self, rows: DataFrame, **options: str | int) -> DataFrame:
        """Write `rows` to Parquet with the given writer `options` and read them back.

        This truncates the lineage and gives Spark accurate size statistics, so it chooses a
        broadcast join below the broadcast threshold and a shuffle join above it.
        """
        path = self.new_path()
        rows.write.save(path, "parquet", **options)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to scratch storage for the lifetime of the application."""
    return Scratch(rows.sparkSession).materialize(rows)
