"""Read CSV deliveries: ISO-8859-1 files with varying headers and column order.

Files are represented as *numbered lines*: DataFrames with `file_name`, `part`, `line_no` and the
raw bytes of each line in `content`. No step needs a whole file in one task, so one very large
delivery is read as fast as many small ones.

A delivery is a file `<name>.csv` anywhere under the landing folder. A large one may be split into
parts, each with a header, as `delivery=<name>.csv/part=<n>/<any name>`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    decode,
    instr,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse import files
from tillhouse.functions import csv_text
from tillhouse.functions.csv_text import CsvDialect
from tillhouse.functions.lines import is_loadable
from tillhouse.scratch import Scratch
from tillhouse.sources.headers import (
    get_field_value,
    first_missing_field,
    with_positions,
)
from tillhouse.sources.schemas import SOURCE_FIELDS

ENCODING = "ISO-8859-1"
SUFFIX = ".csv"
ACCEPTED = "accepted"
REJECTED = "rejected"
IGNORED = "ignored"
INCOMPLETE_FILE = "incomplete_file"

_DELIVERY_PART_PATTERN = r"/delivery=([^/]*)/part=[^/]*/[^/]*\z"


@dataclass(frozen=True)
class Deliveries:
    """The parsed headers and data lines of a set of CSV deliveries.

    Attributes:
        headers: One row per file or part, as returned by `read_headers`.
        lines: One row per data line of a CSV file: `file_name`, `part`, `line_no`, the eight
            typed fields, a `fault` that is null if the line is well-formed, and the raw `text`
            if the line cannot be loaded.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def parse(
        cls,
        lines_df: DataFrame,
        scratch: Scratch,
        dialect: CsvDialect = csv_text.STRICT,
    ) -> Deliveries:
        """Parse numbered lines using each file's header. Results are valid while `scratch` exists."""
        headers_df = scratch.materialize(read_headers(lines_df))
        return cls(
            headers_df, scratch.materialize(_parse_lines(lines_df, headers_df, dialect))
        )

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        scratch: Scratch,
        dialect: CsvDialect = csv_text.STRICT,
    ) -> Deliveries:
        """Parse every delivery under a folder, or a single file. Raise if none is found."""
        raw_df = scan_folder(spark.read, folder)
        if raw_df.isEmpty():
            raise FileNotFoundError(f"There is no {SUFFIX} file in {folder}")
        return cls.parse(add_line_numbers(raw_df, folder, scratch), scratch, dialect)

    def well_formed(self) -> DataFrame:
        return self.lines.where("fault IS NULL")


def scan_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the undecoded lines of the deliveries under `folder`, in batch or streaming mode."""
    path = col("_metadata.file_path")
    line = col("value").cast("binary")
    has_carriage_return = substring(line, -1, 1) == lit(b"\r")
    content = when(has_carriage_return, substring(line, 1, length(line) - 1)).otherwise(
        line
    )
    return (
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
        .where(is_delivery_file(path, SUFFIX))
        .select(
            path.alias("part"),
            col("_metadata.file_block_start").alias("block"),
            content.alias("content"),
        )
    )


def add_line_numbers(raw_df: DataFrame, folder: str, scratch: Scratch) -> DataFrame:
    """Convert the output of `scan_folder` to numbered lines, starting at 1 in each file.

    A task only knows the line order within its block, so each block is offset by the line count of
    the preceding blocks. The order is materialized first, as a rescan may split files differently.
    """
    indexed_df = scratch.materialize(
        raw_df.withColumn("arrival", monotonically_increasing_id())
    )
    cumulative_lines = F.sum("size").over(Window.partitionBy("part").orderBy("block"))
    delivery_name = extract_delivery_name(
        col("part"), files.absolute_path(scratch.spark, folder)
    )
    offsets_df = (
        indexed_df.groupBy("part", "block")
        .agg(count("*").alias("size"), F.max("arrival").alias("last_arrival"))
        .select(
            "part",
            "block",
            (cumulative_lines - col("last_arrival")).alias("shift"),
            delivery_name.alias("file_name"),
        )
    )
    return indexed_df.join(
        scratch.materialize(offsets_df), ["part", "block"]
    ).selectExpr("file_name", "part", "arrival + shift AS line_no", "content")


def is_delivery_file(uri: Column, suffix: str) -> Column:
    """Check whether `uri` is a delivery with the given suffix, or a part of one."""
    return uri.endswith(suffix) | uri.contains(f"{suffix}/part=")


def extract_delivery_name(uri: Column, folder: str) -> Column:
    """Extract the delivery name from the URI of a file under `folder`."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path, prefix = percent_decode(uri), f"{folder}/"
    relative_path = substr(path, instr(path, prefix) + len(prefix))
    multipart_name = percent_decode(regexp_extract(path, _DELIVERY_PART_PATTERN, 1))
    return (
        when(path.rlike(_DELIVERY_PART_PATTERN), multipart_name)
        .when(path.contains(prefix), relative_path)
        .otherwise(substring_index(path, "/", -1))
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header (its first numbered line) and accept or reject the file.

    Returns each file's `line_count`, `status` and first `missing_column` if rejected, plus the
    parsing metadata: `header_line`, `field_count` and the `positions` of the source fields.
    """
    headers = transform(coalesce("cells", array()), csv_text.cell_text)
    is_csv = col("file_name").endswith(SUFFIX)
    status = (
        when(~is_csv, IGNORED)
        .when(isnull("missing_column"), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        lines_df.groupBy("file_name", "part")
        .agg(
            count("*").alias("line_count"),
            F.min("line_no").alias("header_line"),
            min_by("content", "line_no").alias("header"),
        )
        .withColumn("cells", csv_text.split_cells(decode("header", ENCODING)))
        .withColumn("field_count", array_size("cells"))
        .transform(with_positions, headers)
        .withColumn("missing_column", when(is_csv, first_missing_field()))
        .withColumn("status", status)
        .drop("header", "cells")
    )


def _parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, dialect: CsvDialect
) -> DataFrame:
    """Parse numbered lines into typed fields.

    If a line does not match its header, its cells are unreliable, so its fields are set to null.
    """
    structural_error = (
        when(col("status") == REJECTED, INCOMPLETE_FILE)
        .when(isnull("cells"), "broken_quoting")
        .when(array_size("cells") != col("field_count"), "wrong_field_count")
    )
    raw_columns = {name: col(f"{name}_text") for name in dialect.parsers}
    text_exprs = {
        f"{name}_text" if name in raw_columns else name: when(
            isnull("misfit"), csv_text.cell_text(get_field_value(name))
        )
        for name in SOURCE_FIELDS
    }
    return (
        lines_df.where("length(content) > 0")
        .join(headers_df.where(col("status") != IGNORED), ["file_name", "part"])
        .where("line_no != header_line")
        .withColumn("text", decode("content", ENCODING))
        .withColumn("cells", dialect.split(col("text")))
        .withColumn("misfit", structural_error)
        .withColumns(text_exprs)
        .withColumns(
            {name: parse(raw_columns[name]) for name, parse in dialect.parsers.items()}
        )
        .withColumn(
            "fault", coalesce("misfit", csv_text.first_parse_error(raw_columns))
        )
        .withColumn("text", when(~is_loadable(), col("text")))
        .select("file_name", "part", "line_no", "text", *SOURCE_FIELDS, "fault")
    )
