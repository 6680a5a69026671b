"""Read invoice lines from any supported source format into a common schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse import files
from tillhouse.functions import csv_text
from tillhouse.operators.ranking import rank_with_running_total
from tillhouse.scratch import Scratch
from tillhouse.sources import deliveries, workbooks
from tillhouse.sources.headers import MissingColumnError, columns_by_field
from tillhouse.sources.parquet_parts import read_by_schema
from tillhouse.sources.schemas import INVOICE_LINES, SOURCE_FIELDS, build_cast_exprs
from tillhouse.sources.warehouse import export_path

_LINE_COLUMNS = ("sheet", *SOURCE_FIELDS, "text", "fault")


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet, CSV or .xlsx file, or a folder with any of them, as `INVOICE_LINES`.

    All files and sheets are read, and `row_no` increases across them in name order. Each file may
    use any known header aliases; a missing field raises `MissingColumnError`. A line that cannot
    be fully parsed keeps its raw `text`, with the error reason in `fault`.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no source at {path}")
    uris = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).inputFiles()
    readers = {
        deliveries.SUFFIX: _read_csv_lines,
        workbooks.SUFFIX: _read_workbook_lines,
    }
    suffixes = [
        s
        for s in readers
        if any(uri.endswith(s) or f"{s}/part=" in uri for uri in uris)
    ]
    # The .parquet suffix is only required when other supported formats are present.
    parquet_uris = [uri for uri in uris if uri.endswith(".parquet") or not suffixes]
    dfs = [
        _cast_parquet_lines(raw_df)
        for raw_df in read_by_schema(spark, path, parquet_uris)
    ]
    dfs += [readers[suffix](spark, path) for suffix in suffixes]
    if not dfs:
        raise FileNotFoundError(f"There is no source file in {path}")

    has_row_no = all("row_no" in df.columns for df in dfs)
    sort_keys = ["row_no"] if has_row_no else ["part", "line_no"]
    lines_df = reduce(
        DataFrame.unionByName, (df.select(*sort_keys, *_LINE_COLUMNS) for df in dfs)
    )
    numbered_df = lines_df if has_row_no else add_global_row_numbers(lines_df)
    return numbered_df.selectExpr(
        *build_cast_exprs(INVOICE_LINES.columns), "text", "fault"
    )


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the output of `read_source` without the parse error columns."""
    return read_source(spark, path).drop("text", "fault")


def source_path(folder: str) -> str:
    """Return the path of the staged invoice lines in a folder of exported tables."""
    return export_path(folder, INVOICE_LINES)


def read_exported_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged invoice lines from a folder of exported tables."""
    return read_invoice_lines(spark, source_path(folder))


def _cast_parquet_lines(raw_df: DataFrame) -> DataFrame:
    columns = columns_by_field(raw_df, min(raw_df.inputFiles()))
    columns.setdefault("sheet", col("_metadata.file_name"))
    target_types = {
        name: dtype for name, dtype in INVOICE_LINES.columns.items() if name in columns
    }
    raw_columns = {name: col(f"original.{name}") for name in SOURCE_FIELDS}
    return (
        raw_df.select(
            *(
                columns[name].try_cast(dtype).alias(name)
                for name, dtype in target_types.items()
            ),
            struct(*(columns[name].alias(name) for name in SOURCE_FIELDS)).alias(
                "original"
            ),
            expr("_metadata.file_path AS part"),
            expr("_metadata.row_index + 1 AS line_no"),
        )
        .withColumn("fault", csv_text.first_parse_error(raw_columns))
        .withColumn("text", when(isnotnull("fault"), to_json("original")))
    )


def _read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    parsed = deliveries.Deliveries.in_folder(
        spark, path, Scratch(spark), csv_text.TOLERANT
    )
    rejected_file = parsed.headers.where(col("status") == deliveries.REJECTED).first()
    if rejected_file:
        raise MissingColumnError(
            rejected_file["missing_column"], rejected_file["file_name"]
        )
    return parsed.lines.withColumnRenamed("file_name", "sheet")


def _read_workbook_lines(spark: SparkSession, path: str) -> DataFrame:
    parsed = workbooks.ParsedWorkbooks.in_folder(
        spark, path, Scratch(spark), header_row=None
    )
    if rejected_file := parsed.books.where(
        col("status") != deliveries.ACCEPTED
    ).first():
        if rejected_file["error"]:
            raise ValueError(
                f"{rejected_file['file_name']} cannot be read: {rejected_file['error']}"
            )
        raise MissingColumnError(
            rejected_file["missing_column"], rejected_file["file_name"]
        )
    part = format_string(
        "%s/%s#%05d", lit(files.uri(spark, path)), "file_name", "sheet_no"
    )
    text = when(isnotnull("fault"), to_json("cells"))
    lines_df = parsed.rows.withColumnRenamed("row_no", "line_no")
    return lines_df.withColumns({"part": part, "text": text})


def add_global_row_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a global `row_no` by offsetting `line_no` by the total size of the preceding parts."""
    scratch = Scratch(lines_df.sparkSession)
    sizes_df = scratch.materialize(
        lines_df.groupBy("part").agg(F.max("line_no").alias("size"))
    )
    totals_df = rank_with_running_total(sizes_df, [asc("part")], "size")
    offsets_df = scratch.materialize(
        totals_df.selectExpr("part", "running_total - size AS start")
    )
    return lines_df.join(offsets_df, "part").withColumn(
        "row_no", expr("start + line_no")
    )
