"""Parse workbook XML chunks into rows of string cells.

Cells stay nested in their chunk throughout. Each chunk is joined only to the shared strings
that it references.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    from_xml,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillhouse.scratch import Scratch
from tillhouse.sources import xlsx

# Pickle `_expand_chunks_to_rows` by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RICH_TEXT_SCHEMA = "struct<t string, r array<struct<t string>>>"
_CELL_SCHEMA = f"struct<_r string, _t string, v string, is {_RICH_TEXT_SCHEMA}>"
_DOCUMENT_SCHEMA = (
    f"sheetData struct<row array<struct<_r string, c array<{_CELL_SCHEMA}>>>>,"
    f" si array<{_RICH_TEXT_SCHEMA}>, broken string"
)
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "broken",
}
_CELL_ADDRESS_PATTERN = r"^[A-Za-z]{0,3}\d*$"
_SHEET_COLUMNS = ["file_name", "from_1904", "sheet_no", "sheet"]
_CHUNK_KEYS = ["file_name", "sheet_no", "piece_no"]
_ROW_SCHEMA = (
    "file_name string, from_1904 boolean, sheet_no int, sheet string,"
    " row_no long, error string, cells array<string>, numeric array<boolean>"
)
# Keep files small: a scan decodes thousands of rows per batch, and each row is a whole chunk.
_CHUNKS_PER_FILE = 16


def parse_sheet_rows(pieces: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse XML chunks into sheet rows, keeping those that are non-empty or have an `error`.

    Each row has a `row_no`, its `cells` as strings, and a `numeric` flag per cell. One extra
    row per chunk, without cells, carries any chunk-level error.
    """
    parsed_df = scratch.materialize(
        _parse_xml_chunks(pieces), maxRecordsPerFile=_CHUNKS_PER_FILE
    )
    chunk_strings_df = (
        parsed_df.select(*_CHUNK_KEYS, explode("text_nos").alias("text_no"))
        .join(_extract_shared_strings(parsed_df), ["file_name", "text_no"])
        .groupBy(*_CHUNK_KEYS)
        .agg(collect_list(struct("text_no", "text")).alias("texts"))
    )
    rows_df = (
        parsed_df.where("size(rows) > 0")
        .select(*_SHEET_COLUMNS, "piece_no", "last_row", "rows")
        .join(chunk_strings_df, _CHUNK_KEYS, "left")
        .mapInArrow(_expand_chunks_to_rows, _ROW_SCHEMA)
    )
    return rows_df.unionByName(
        parsed_df.select(*_SHEET_COLUMNS, "error"), allowMissingColumns=True
    )


def _parse_xml_chunks(pieces: DataFrame) -> DataFrame:
    """Parse each chunk into `shared` strings, or into `rows` and the `text_nos` they reference."""

    def parse_cell(xml_cell: Column) -> Column:
        cell_type = coalesce(xml_cell["_t"], lit("n"))
        value = when(cell_type == "inlineStr", _flatten_rich_text(xml_cell["is"])).when(
            cell_type != "e", xml_cell["v"]
        )
        return struct(
            xml_cell["_r"].alias("address"),
            cell_type.alias("kind"),
            value.alias("value"),
            when(cell_type == "s", xml_cell["v"].try_cast("long")).alias("text_no"),
        )

    def parse_row(xml_row: Column) -> Column:
        row_number = xml_row["_r"].try_cast("int")
        return struct(
            row_number.alias("number"),
            (xml_row["_r"].isNotNull() & row_number.isNull()).alias("misnumbered"),
            transform(xml_row["c"], parse_cell).alias("cells"),
        )

    string_ids = transform(
        "rows", lambda row: coalesce(row["cells"]["text_no"], array())
    )
    return (
        pieces.withColumn("xml", from_xml("xml", _DOCUMENT_SCHEMA, _XML_OPTIONS))
        .select(
            *_SHEET_COLUMNS,
            "piece_no",
            "last_row",
            coalesce("error", when(isnotnull("xml.broken"), "Malformed XML")).alias(
                "error"
            ),
            transform("xml.si", _flatten_rich_text).alias("shared"),
            transform("xml.sheetData.row", parse_row).alias("rows"),
        )
        .withColumn("text_nos", array_distinct(flatten(string_ids)))
    )


def _extract_shared_strings(parsed_df: DataFrame) -> DataFrame:
    """Return each workbook's shared strings, indexed by `text_no` consecutively across chunks."""
    chunks_df = parsed_df.where("sheet_no IS NULL AND size(shared) > 0")
    cumulative_window = Window.partitionBy("file_name").orderBy("piece_no")
    chunk_offset = F.sum("size").over(cumulative_window) - col("size")
    sizes_df = chunks_df.select("file_name", "piece_no", size("shared").alias("size"))
    return (
        chunks_df.join(
            sizes_df.withColumn("earlier", chunk_offset), ["file_name", "piece_no"]
        )
        .select("file_name", "earlier", posexplode("shared").alias("place", "text"))
        .select("file_name", expr("earlier + place AS text_no"), "text")
    )


def _expand_chunks_to_rows(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in pieces:
        for i, last_row in enumerate(batch["last_row"].to_pylist()):
            # Copy instead of slicing: Arrow's `if_else` corrupts strings in sliced arrays.
            chunk = batch.take([i])
            rows = _build_row_batch(
                chunk["rows"].flatten(), chunk["texts"].flatten(), last_row
            )
            sheet_columns = {
                name: pa.repeat(batch[name][i], len(rows)) for name in _SHEET_COLUMNS
            }
            yield pa.record_batch(
                sheet_columns | dict(zip(rows.schema.names, rows.columns))
            )


def _build_row_batch(
    rows: pa.StructArray, shared_strings: pa.StructArray, last_row: int
) -> pa.RecordBatch:
    """Build a batch from one chunk's rows, padding columns skipped by cell addresses with nulls.

    A row without a number, or a cell without an address, is placed right after the previous one.
    """
    row_numbers, is_misnumbered, cells = rows.flatten()
    addresses, cell_types, values, string_ids = cells.flatten().flatten()
    cell_counts = cells.value_lengths().fill_null(0).to_numpy()
    row_indices = np.arange(len(rows))
    row_no_offsets = (
        pc.fill_null_forward(pc.subtract(row_numbers, row_indices))
        .fill_null(last_row + 1)
        .to_numpy()
    )

    parent_rows = np.repeat(row_indices, cell_counts)
    cell_positions = (
        np.arange(len(parent_rows))
        - (np.cumsum(cell_counts) - cell_counts)[parent_rows]
    )
    # Put the row index in the high bits so a single cumulative maximum restarts at each row.
    packed_gaps = np.maximum(_parse_column_indices(addresses) - cell_positions, 0) + (
        parent_rows << 32
    )
    column_indices = (
        cell_positions + np.maximum.accumulate(packed_gaps) - (parent_rows << 32)
    )
    row_widths = np.zeros(len(rows) + 1, np.int64)
    np.maximum.at(row_widths, parent_rows + 1, column_indices + 1)
    list_offsets = np.cumsum(row_widths)
    take_indices = np.full(list_offsets[-1], -1)
    take_indices[list_offsets[parent_rows] + column_indices] = np.arange(
        len(parent_rows)
    )

    def to_dense_rows(cell_values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            list_offsets,
            cell_values.take(pa.array(take_indices, mask=take_indices < 0)),
        )

    values = _null_if_empty(values)
    resolved = _resolve_cell_values(cell_types, values, string_ids, shared_strings)
    errors = np.full(len(rows), None)
    for i in np.flatnonzero(pc.and_(resolved.is_null(), values.is_valid())):
        errors[parent_rows[i]] = max(
            errors[parent_rows[i]] or "", f"Invalid cell value: {values[i]}"
        )
    has_invalid_address = pc.invert(
        pc.match_substring_regex(addresses, _CELL_ADDRESS_PATTERN)
    ).fill_null(False)
    errors[
        parent_rows[
            np.flatnonzero(
                pc.or_(has_invalid_address, is_misnumbered.take(parent_rows))
            )
        ]
    ] = "Invalid address"

    resolved = _null_if_empty(resolved)
    keep_mask = errors.astype(bool)
    keep_mask[parent_rows[np.flatnonzero(resolved.is_valid())]] = True
    output_columns = {
        "row_no": row_indices + row_no_offsets,
        "error": pa.array(errors, pa.string()),
        "cells": to_dense_rows(resolved),
        "numeric": to_dense_rows(pc.equal(cell_types, "n")),
    }
    return pa.record_batch(output_columns).filter(keep_mask)


def _resolve_cell_values(
    cell_types: pa.Array,
    values: pa.Array,
    string_ids: pa.Array,
    shared_strings: pa.StructArray,
) -> pa.Array:
    """Return each cell as a string, or null for an invalid number or shared string reference."""
    shared_ids, shared_values = shared_strings.flatten()
    is_true = pc.or_(pc.equal(values, "1"), pc.equal(values, "true"))
    resolved_by_type = {
        "n": xlsx.normalise_numeric_strings(
            pc.if_else(pc.equal(cell_types, "n"), values, None)
        ),
        "b": pc.if_else(is_true, "TRUE", "FALSE"),
        "s": shared_values.take(pc.index_in(string_ids, shared_ids)),
    }
    for cell_type, resolved in resolved_by_type.items():
        values = pc.if_else(pc.equal(cell_types, cell_type), resolved, values)
    return values


def _parse_column_indices(addresses: pa.Array) -> np.ndarray:
    """Return column indices: 0 for 'A7', 26 for 'AA7', and -1 for a missing or invalid address."""

    def to_column_index(letters: str) -> int:
        valid_letters = (
            letters
            if len(letters) <= 3 and letters.isascii() and letters.isalpha()
            else ""
        )
        return (
            sum(
                (ord(letter) - ord("@")) * 26**power
                for power, letter in enumerate(valid_letters[::-1])
            )
            - 1
        )

    encoded = pc.ascii_upper(
        pc.ascii_rtrim(addresses.fill_null(""), digits)
    ).dictionary_encode()
    return np.array(list(map(to_column_index, encoded.dictionary.to_pylist())), int)[
        encoded.indices.to_numpy()
    ]


def _null_if_empty(values: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(values, ""), None, values)


def _flatten_rich_text(item: Column) -> Column:
    return concat_ws("", item["t"], item["r"]["t"])
