"""Excel (.xlsx) source. Cells are read as strings; headers and types are resolved in Spark.

A workbook is a file `<name>.xlsx` anywhere under a folder, or `delivery=<name>.xlsx/part=0/<any>`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse import files
from tillhouse.functions import csv_text
from tillhouse.scratch import Scratch
from tillhouse.sources import xlsx
from tillhouse.sources.deliveries import (
    ACCEPTED,
    REJECTED,
    extract_delivery_name,
    is_delivery_file,
)
from tillhouse.sources.headers import get_field_value, with_positions
from tillhouse.sources.schemas import SOURCE_FIELDS
from tillhouse.sources.sheets import parse_sheet_rows

SUFFIX = ".xlsx"
UNREADABLE = "unreadable"

# Epochs of Excel's 1900 and 1904 date systems.
_EPOCH_1900 = date(1899, 12, 30)
_EPOCH_1904 = date(1904, 1, 1)
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class ParsedWorkbooks:
    """The statuses and data rows of parsed workbooks.

    Attributes:
        books: One row per `file_name`, with its `status` and any `error` that makes it
            unreadable or `missing_column` that is absent from all of its sheets.
        rows: The data rows of accepted workbooks: `file_name`, `sheet_no`, `sheet`, `row_no`,
            all `cells`, the eight typed fields, and a `fault` that is null if all fields are
            valid. Fields missing from a sheet are null.
    """

    books: DataFrame
    rows: DataFrame

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        scratch: Scratch,
        header_row: int | None = 1,
        piece_bytes: int = xlsx.CHUNK_BYTES,
    ) -> ParsedWorkbooks:
        """Parse all workbooks under a folder, or a single file. At least one must exist.

        If `header_row` is None, each sheet's first non-empty row is used as its header.
        """
        path = col("_metadata.file_path")
        file_name = extract_delivery_name(
            path, files.absolute_path(spark, folder)
        ).alias("file_name")
        files_df = spark.read.load(
            folder, format="binaryFile", recursiveFileLookup=True
        )
        workbooks_df = files_df.where(is_delivery_file(path, SUFFIX)).select(
            file_name, "content"
        )
        split_workbooks = partial(xlsx.cut_workbooks, piece_bytes=piece_bytes)
        chunks_df = workbooks_df.mapInArrow(split_workbooks, xlsx.CHUNK_SCHEMA)
        repartitioned_df = chunks_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        rows_df = scratch.materialize(parse_sheet_rows(repartitioned_df, scratch))
        sheets_df = scratch.materialize(_extract_sheet_headers(rows_df, header_row))
        if sheets_df.isEmpty():
            raise FileNotFoundError(f"There is no {SUFFIX} file in {folder}")
        statuses_df = _get_workbook_statuses(sheets_df)
        accepted_df = statuses_df.where(col("status") == ACCEPTED)
        return cls(
            statuses_df,
            _cast_data_rows(
                rows_df, sheets_df.join(accepted_df, "file_name", "left_semi")
            ),
        )


def _extract_sheet_headers(rows_df: DataFrame, header_row: int | None) -> DataFrame:
    row_no = col("row_no")
    candidate_row_no = (
        row_no if header_row is None else when(row_no == header_row, row_no)
    )
    return (
        rows_df.groupBy("file_name", "sheet_no")
        .agg(
            F.max("error").alias("error"),
            F.min(candidate_row_no).alias("header_row"),
            min_by("cells", candidate_row_no).alias("header"),
        )
        .transform(with_positions, coalesce("header", array()))
    )


def _get_workbook_statuses(sheets_df: DataFrame) -> DataFrame:
    missing_columns = (
        when(F.max(f"positions.{name}") == 0, name) for name in SOURCE_FIELDS
    )
    is_readable = F.max("error").isNull()
    status = when(isnotnull("error"), UNREADABLE).when(
        isnull("missing_column"), ACCEPTED
    )
    return (
        sheets_df.groupBy("file_name")
        .agg(
            F.max("error").alias("error"),
            when(is_readable, coalesce(*missing_columns)).alias("missing_column"),
        )
        .withColumn("status", status.otherwise(REJECTED))
    )


def _cast_data_rows(rows_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    is_serial_date = expr("get(numeric, positions.invoice_date - 1)")
    raw_date = get_field_value("invoice_date")
    serial_timestamp = when(is_serial_date, _excel_serial_to_timestamp(raw_date))
    parsed_fields = {
        "quantity": csv_text.parse_whole_number(get_field_value("quantity")),
        "price": csv_text.parse_rounded_price(get_field_value("price")),
        "invoice_date": serial_timestamp.otherwise(csv_text.parse_short_time(raw_date)),
    }
    fields = struct(
        *(
            parsed_fields.get(name, get_field_value(name)).alias(name)
            for name in SOURCE_FIELDS
        )
    )
    # Pass the fields through a generator so Spark does not re-parse them in each downstream filter.
    return (
        rows_df.join(sheets_df, ["file_name", "sheet_no"])
        .where("row_no > header_row")
        .select("*", inline(array(fields)))
        .withColumn(
            "fault",
            csv_text.first_parse_error(
                {name: get_field_value(name) for name in parsed_fields}
            ),
        )
        .select(
            "file_name", "sheet_no", "sheet", "row_no", "cells", *SOURCE_FIELDS, "fault"
        )
    )


def _excel_serial_to_timestamp(serial_date: Column) -> Column:
    """Convert a serial date to a timestamp rounded to the second, or null outside years 1-9999."""
    epoch_offset_days = when(
        col("from_1904"), (_EPOCH_1904 - _EPOCH_1900).days
    ).otherwise(0)
    seconds = F.round(serial_date.try_cast("decimal(30,22)") * _SECONDS_PER_DAY).cast(
        "long"
    )
    seconds += epoch_offset_days * _SECONDS_PER_DAY
    min_date_seconds, max_date_seconds = (
        (day - _EPOCH_1900).days * _SECONDS_PER_DAY for day in (date.min, date.max)
    )
    valid_seconds = when(
        seconds.between(min_date_seconds, max_date_seconds + _SECONDS_PER_DAY - 1),
        seconds,
    )
    return lit(_EPOCH_1900.isoformat()).cast("timestamp_ntz") + valid_seconds.cast(
        "interval second"
    )
