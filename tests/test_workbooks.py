"""Tests for .xlsx ingestion, using synthetic valid and corrupt workbooks."""

import io
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_tuples
from tests.support.metrics import recorded_steps
from tests.support.tables import HEADER
from tillhouse import Warehouse
from tillhouse.plans.intake import workbooks
from tillhouse.scratch import Scratch
from tillhouse.sources import xlsx
from tillhouse.sources.archive import restore_workbook_folder
from tillhouse.sources.headers import MissingColumnError
from tillhouse.sources.invoices import read_invoice_lines
from tillhouse.sources.workbooks import ParsedWorkbooks

INVOICE_TIME = datetime(2024, 5, 1, 9, 30)


def write_workbook(path, sheets: dict[str, list[list]], date1904=False) -> str:
    """Write a minimal .xlsx file, with shared strings in the first sheet and inline in the rest.

    A string that starts with `t=` is inserted as the cell's raw XML attributes and content.
    """
    namespaces = 'xmlns="urn:sheet" xmlns:r="urn:links"'
    shared_strings = []
    sheet_entries = ""
    relationships = ""

    def render_cell(value, address: str, inline: bool) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if value.startswith("t="):
            return f'<c r="{address}" {value}</c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{value}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{value[:1]}</t></r><r><t>{value[1:]}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    with ZipFile(path, "w") as archive:
        for sheet_no, (name, rows) in enumerate(sheets.items()):
            rows_xml = ""
            for row_no, row in enumerate(rows, start=1):
                cells = (
                    render_cell(v, f"{c}{row_no}", sheet_no > 0)
                    for v, c in zip(row, "ABCDEFGH")
                )
                rows_xml += f"<row>{''.join(cells)}</row>"
            sheet_xml = (
                f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/s{sheet_no}.xml", sheet_xml)
            sheet_entries += f'<sheet name="{name}" r:id="r{sheet_no}"/>'
            relationships += f'<link Id="r{sheet_no}" Target="s{sheet_no}.xml"/>'
        workbook_xml = (
            f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheet_entries}</sheets>'
        )
        archive.writestr(
            "xl/workbook.xml", f"<workbook {namespaces}>{workbook_xml}</workbook>"
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<links>{relationships}</links>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {namespaces}>{''.join(shared_strings)}</sst>"
        )
    return str(path)


def test_reads_all_sheets_in_order(spark, tmp_path):
    header = HEADER.split(",")
    first_row = [
        489434,
        "85A",
        "Café mug",
        12,
        45413.395833333336,
        2.5499999999999998,
        None,
        "Norland",
    ]
    second_row = ["C1", 22, None, -1, "5/1/2024 9:30", "free", 17850, "Norland"]
    sheets = {
        "Old": [header, first_row],
        "Blank": [],
        "New": [[], header[::-1], second_row[::-1]],
    }
    write_workbook(tmp_path / "sales.xlsx", sheets)
    assert [
        row[1:] for row in collect_tuples(read_invoice_lines(spark, str(tmp_path)))
    ] == [
        (
            "Old",
            "489434",
            "85A",
            "Café mug",
            12,
            INVOICE_TIME,
            Decimal("2.55"),
            None,
            "Norland",
        ),
        ("New", "C1", "22", None, -1, INVOICE_TIME, None, "17850", "Norland"),
    ]


def test_supports_1904_date_system_and_rejects_missing_column(spark, tmp_path):
    header = HEADER.split(",")
    row = [1, "A", "Mug", 1, 43951.395833333336, 1, 1, "Norland"]
    path = write_workbook(tmp_path / "a.xlsx", {"Sales": [header, row]}, date1904=True)
    assert collect_tuples(read_invoice_lines(spark, path), "invoice_date") == [
        (INVOICE_TIME,)
    ]
    with pytest.raises(MissingColumnError, match="country"):
        read_invoice_lines(
            spark, write_workbook(tmp_path / "b.xlsx", {"Sales": [header[:-1]]})
        )


def test_ingest_parses_all_cell_types_rejects_bad_files_and_quarantines_bad_rows(
    spark, tmp_path
):
    header = HEADER.split(",")
    formula, error, boolean = (
        't="str"><f>A1</f><v>x </v>',
        't="e"><v>#N/A</v>',
        't="b"><v>1</v>',
    )
    valid_rows = [
        [1e21, boolean, formula, "3.0", "2024-05-01", 1.005, error, "Norland"],
        [],
        [2, 1e-7, "a &amp; b", -2147483648, -0.5, "-.125", 17850.0, None],
    ]
    invalid_rows = [
        [*[None] * i, value]
        for i, value in ((3, 1.5), (4, "45413"), (4, 3e6), (5, 1e8))
    ]
    sheets = {
        "All": [header, *valid_rows, *invalid_rows, header],
        "Few": [["Price"], [2]],
        "Notes": [["To do"], [1]],
    }
    valid_path = write_workbook(tmp_path / "a b.xlsx", sheets)
    write_workbook(tmp_path / "narrow.xlsx", {"Sales": [header[:-1], valid_rows[0]]})
    (tmp_path / "cut.xlsx").write_bytes(Path(valid_path).read_bytes()[:-99])
    (tmp_path / "notes.XLSX").write_text("Not data")

    warehouse = Warehouse.trial(spark)
    ingested_df = workbooks.ingest_workbooks(warehouse, str(tmp_path))
    assert collect_tuples(
        ingested_df, "sheet", "row_no", "invoice_no", "stock_code", "description"
    ) == [
        ("All", 2, "1" + "0" * 21, "TRUE", "x "),
        ("All", 4, "2", "0.0000001", "a & b"),
        ("Few", 2, None, None, None),
    ]
    assert collect_tuples(
        ingested_df, "quantity", "invoice_date", "price", "customer_id"
    ) == [
        (-(2**31), datetime(1899, 12, 29, 12), Decimal("-0.13"), "17850"),
        (3, datetime(2024, 5, 1), Decimal("1.01"), None),
        (None, None, 2, None),
    ]
    assert collect_tuples(warehouse.read(workbooks.WORKBOOK_REPORT).drop("error")) == [
        ("a b.xlsx", "accepted", None),
        ("cut.xlsx", "unreadable", None),
        ("narrow.xlsx", "rejected", "country"),
    ]
    quarantine_df = warehouse.read(workbooks.WORKBOOK_QUARANTINE)
    fields = ["quantity", "invoice_date", "invoice_date", "price", "quantity"]
    expected = [
        (row_no, f"invalid_{field}") for row_no, field in enumerate(fields, start=5)
    ]
    assert collect_tuples(quarantine_df, "row_no", "reason") == expected
    assert quarantine_df.where("row_no = 9").first().cells == header
    with pytest.raises(ValueError, match="cannot be read"):
        read_invoice_lines(spark, str(tmp_path / "cut.xlsx"))


def test_shared_strings_are_chunked_and_resolved_per_workbook(spark, tmp_path):
    header = HEADER.split(",")
    names = [f" Mug {n} " for n in range(200)]
    edge_cases = ["", "x<![CDATA[" + "</si>" * 400 + "]]>"]
    for workbook, descriptions in (("a", names + edge_cases), ("b", names[::-1])):
        rows = [[1, "A", text] for text in descriptions]
        write_workbook(tmp_path / f"{workbook}.xlsx", {"Sales": [header, *rows]})
    for workbook, cell in (
        ("c", 't="s"><v>99</v>'),
        ("d", 't="n"><v>x</v>'),
        ("e", "a<b"),
    ):
        write_workbook(tmp_path / f"{workbook}.xlsx", {"Sales": [header, [cell]]})

    workbook = pa.record_batch(
        {"file_name": ["b"], "content": [(tmp_path / "b.xlsx").read_bytes()]}
    )
    chunks = pa.Table.from_batches(xlsx.cut_workbooks([workbook], 500)).to_pylist()
    assert sum(chunk["sheet_no"] is None for chunk in chunks) > 10

    parsed = ParsedWorkbooks.in_folder(
        spark, str(tmp_path), Scratch(spark), piece_bytes=500
    )
    actual = parsed.rows.orderBy("file_name", "row_no").collect()
    assert [row.description for row in actual] == [
        *names,
        None,
        "x" + "</si>" * 400,
        *names[::-1],
    ]
    unreadable_df = parsed.books.where("status = 'unreadable'")
    assert collect_tuples(unreadable_df, "file_name") == [
        ("c.xlsx",),
        ("d.xlsx",),
        ("e.xlsx",),
    ]


def test_ingest_does_not_shuffle_individual_rows_or_cells(spark, tmp_path):
    rows = [[n, 't="s"><v>0</v>', None, 1, 45413, 2.5, None, 7] for n in range(500)]
    write_workbook(tmp_path / "a.xlsx", {"Sales": [HEADER.split(","), *rows]})
    with recorded_steps(spark) as steps:
        ingested_df = workbooks.ingest_workbooks(Warehouse.trial(spark), str(tmp_path))
    actual = collect_tuples(ingested_df, "stock_code", "customer_id", "country")
    assert actual == [("Invoice", None, "7")] * 500
    assert (
        0
        < max(step.rows for step in steps if step.description.startswith("Exchange"))
        < 50
    )


def test_ingest_raises_when_folder_has_no_workbooks(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("Not data")
    with pytest.raises(FileNotFoundError, match="no .xlsx file"):
        workbooks.ingest_workbooks(Warehouse.trial(spark), str(tmp_path))


def test_sample_parsing_is_independent_of_chunk_size_and_preserves_all_rows(
    spark, sample
):
    folder = restore_workbook_folder(spark, sample)
    baseline = ParsedWorkbooks.in_folder(spark, folder, Scratch(spark))
    chunked = ParsedWorkbooks.in_folder(spark, folder, Scratch(spark), piece_bytes=3000)
    columns = [name for name in baseline.rows.columns if name != "cells"]
    assert collect_tuples(chunked.rows, *columns) == collect_tuples(
        baseline.rows, *columns
    )

    row_counts = dict(collect_tuples(chunked.rows.groupBy("file_name").count()))
    for workbook in pq.read_table(f"{sample}/workbook_files.parquet").to_pylist():
        if workbook["file_name"] in row_counts:
            archive = ZipFile(io.BytesIO(workbook["content"]))
            xml = b"".join(
                archive.read(n) for n in archive.namelist() if "worksheets/" in n
            )
            rows = re.split(rb"<(?:\w+:)?row\b", xml)[1:]
            non_empty_rows = [
                row for row in rows if re.search(rb"[^>]</(\w+:)?[vt]>", row)
            ]
            assert row_counts[workbook["file_name"]] == sum(
                not r.startswith(b' r="1"') for r in non_empty_rows
            )
    assert len(row_counts) >= 10
