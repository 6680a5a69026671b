"""Archive tables that store the raw lines of every delivered file, and every workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tillhouse.scratch import Scratch
from tillhouse.sources.schemas import LANDING_LINES, WORKBOOK_FILES
from tillhouse.sources.warehouse import Warehouse

LINES_PER_PART = 250_000


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive in `folder` as numbered lines, deduplicating lines ingested twice."""
    archive_df = Warehouse(spark, folder).read(LANDING_LINES)
    return archive_df.distinct().withColumn("part", col("file_name"))


def unpack_archive(
    lines_df: DataFrame, out_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines, byte for byte, to a new landing folder at `out_dir`.

    Large files are split into parts that repeat the header, so no single task writes a whole one.
    """
    chunked_df = lines_df.selectExpr(
        "file_name AS delivery",
        f"line_no div {lines_per_part} AS part",
        "line_no",
        "content",
    )
    first_lines_df = chunked_df.groupBy("delivery", "part").agg(
        F.min(struct("line_no", "content")).alias("first")
    )
    repeated_headers_df = (
        first_lines_df.withColumn(
            "header", expr("min(first) OVER (PARTITION BY delivery)")
        )
        .where("header.line_no < first.line_no")
        .select("delivery", "part", "header.*")
    )
    (
        chunked_df.unionByName(repeated_headers_df)
        .repartition("delivery", "part")
        .sortWithinPartitions("delivery", "part", "line_no")
        .select("delivery", "part", col("content").cast("string"))
        .write.partitionBy("delivery", "part")
        .text(out_dir, lineSep="\r\n")
    )


def restore_landing_folder(spark: SparkSession, folder: str) -> str:
    """Unpack the archive in `folder` to scratch storage so jobs can replay past deliveries."""
    out_dir = Scratch(spark).new_path()
    unpack_archive(read_archive(spark, folder), out_dir)
    return out_dir


def restore_workbook_folder(spark: SparkSession, folder: str) -> str:
    """Restore the archived workbooks in `folder` as files in scratch storage.

    Spark appends a trailing newline to each file, which ZIP readers ignore.
    """
    out_dir = Scratch(spark).new_path()
    workbooks_df = Warehouse(spark, folder).read(WORKBOOK_FILES)
    deliveries_df = workbooks_df.selectExpr(
        "file_name AS delivery", "0 AS part", "string(content)"
    )
    deliveries_df.hint("rebalance").write.partitionBy("delivery", "part").text(out_dir)
    return out_dir
