from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_tuples
from tests.support.tables import (
    HEADER,
    make_landing_lines,
    line,
    write_csv,
    write_table,
)
from tillhouse import Warehouse
from tillhouse.plans.intake import landing
from tillhouse.scratch import Scratch
from tillhouse.sources.archive import read_archive, unpack_archive
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.headers import MissingColumnError
from tillhouse.sources.invoices import read_invoice_lines, read_source
from tillhouse.sources.schemas import INVOICE_LINES, SOURCE_FIELDS

INVOICE_TIME = datetime(2024, 5, 1, 9, 30)


def make_csv_line(invoice_no="1", name="Mug", quantity="2", price="1.50") -> str:
    return f"{invoice_no},A,{name},{quantity},2024-05-01 09:30:00,{price},7.0,Norland"


def write_parquet_part(path, *invoice_numbers, without=None):
    row = {
        "StockCode": 85123,
        "Description": "Mug",
        "QUANTITY": 2,
        "InvoiceDate": INVOICE_TIME,
        "UnitPrice": 1.5,
        "Customer ID": 17850.0,
        "Country": "Norland",
        "till.no": 3,
    }
    row.pop(without, None)
    pq.write_table(
        pa.Table.from_pylist([{" Invoice ": n, **row} for n in invoice_numbers]), path
    )


def test_parquet_parts_are_unioned_cast_and_numbered_in_filename_order(spark, tmp_path):
    write_parquet_part(tmp_path / "2025.parquet", 3, 4, 5)
    write_parquet_part(tmp_path / "2024.parquet", 1, 2)
    lines_df = read_invoice_lines(spark, str(tmp_path))
    assert dict(lines_df.dtypes) == INVOICE_LINES.columns
    assert collect_tuples(lines_df, "row_no", "invoice_no") == [
        (n, str(n)) for n in range(1, 6)
    ]
    expected_fields = (
        "1",
        "85123",
        "Mug",
        2,
        INVOICE_TIME,
        Decimal("1.50"),
        "17850.0",
        "Norland",
    )
    assert collect_tuples(lines_df)[0] == (1, "2024.parquet", *expected_fields)


def test_missing_column_or_source_raises(spark, tmp_path):
    write_parquet_part(tmp_path / "a.parquet", 1, without="Country")
    with pytest.raises(MissingColumnError, match="country"):
        read_invoice_lines(spark, str(tmp_path / "a.parquet"))
    with pytest.raises(MissingColumnError, match="price"):
        read_invoice_lines(
            spark, write_csv(tmp_path / "b.csv", [HEADER.replace("Price", "Cost")])
        )
    with pytest.raises(FileNotFoundError):
        read_invoice_lines(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_source_decodes_latin_1_and_partially_parses_malformed_lines(
    spark, tmp_path, line_end
):
    rows = [HEADER, make_csv_line(name='"£5 mug, 9"""'), make_csv_line(quantity="two")]
    lines_df = read_source(spark, write_csv(tmp_path / "may.csv", rows, line_end))
    assert collect_tuples(
        lines_df, "sheet", "quantity", "description", "country", "text", "fault"
    ) == [
        ("may.csv", 2, '£5 mug, 9"', "Norland", None, None),
        ("may.csv", None, "Mug", "Norland", rows[2], "invalid_quantity"),
    ]


def test_csv_source_accepts_spreadsheet_export_formats(spark, tmp_path):
    timestamps = ["2024-05-01 09:30", "2024-05-01T09:30:00.0", "5/1/2024 9:30:00"]
    timestamps += ["2024-05-01", "5/1/2024"]
    rows = [
        f'1,A,12" RULER, 2.0,{timestamp},1.505,7,Norland' for timestamp in timestamps
    ]
    lines_df = read_source(spark, write_csv(tmp_path / "may.csv", [HEADER, *rows]))
    assert collect_tuples(
        lines_df, "description", "quantity", "price", "fault", "invoice_date"
    ) == [
        ('12" RULER', 2, Decimal("1.51"), None, timestamp)
        for timestamp in [datetime(2024, 5, 1)] * 2 + [INVOICE_TIME] * 3
    ]


@pytest.mark.parametrize("copies", [1, 9])
def test_reads_all_parts_with_mixed_headers_types_and_formats(spark, tmp_path, copies):
    for part_no in range(copies):
        write_parquet_part(tmp_path / f"a [{part_no}]%.parquet", 1)
        write_table(
            tmp_path / "later" / f"{part_no}.parquet",
            SOURCE_FIELDS,
            [line(invoice_no="3")],
        )
    write_csv(tmp_path / "b.csv", [HEADER, make_csv_line("2")])
    lines_df = read_invoice_lines(spark, str(tmp_path))
    actual = [
        row[1:]
        for row in collect_tuples(
            lines_df, "row_no", "invoice_no", "price", "customer_id"
        )
    ]
    first_rows = [("1", 1.5, "17850.0")] * copies
    last_rows = [("3", 5, "7.0")] * copies
    assert actual == [*first_rows, ("2", 1.5, "7.0"), *last_rows]


def test_parquet_value_of_wrong_type_is_flagged_invalid(spark, tmp_path):
    columns = SOURCE_FIELDS | {"quantity": "string"}
    path = write_table(tmp_path / "a.parquet", columns, [line(quantity="two")])
    (row,) = read_source(spark, path).collect()
    assert row.fault == "invalid_quantity" and '"quantity":"two"' in row.text


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in ("b.csv", "sub/b.csv", "a b+c.csv"):
        write_csv(
            tmp_path / name,
            [HEADER, *(make_csv_line(str(n)) for n in range(2, 102))],
            "\r\n",
        )
    with Scratch(spark) as scratch:
        lines_df = Deliveries.in_folder(spark, str(tmp_path), scratch).well_formed()
        match_counts_df = (
            lines_df.where("invoice_no = string(line_no)").groupBy("file_name").count()
        )
        assert collect_tuples(match_counts_df) == [
            ("a b+c.csv", 100),
            ("b.csv", 100),
            ("sub/b.csv", 100),
        ]


def test_archive_round_trips_when_unpacked_into_parts(spark, awkward, tmp_path):
    archive = read_archive(spark, awkward)
    target_dir = str(tmp_path / "landing")
    unpack_archive(archive, target_dir, lines_per_part=5)
    columns = ("file_name", "text", "fault", *SOURCE_FIELDS)
    with Scratch(spark) as scratch:
        unpacked = Deliveries.in_folder(spark, target_dir, scratch)
        assert unpacked.headers.where("file_name = 'varied.csv'").count() > 5
        expected = collect_tuples(Deliveries.parse(archive, scratch).lines, *columns)
        assert collect_tuples(unpacked.lines, *columns) == expected


@pytest.fixture
def landing_folder(tmp_path) -> str:
    # The invalid lines are synthetic test data.
    folder = tmp_path / "landing"
    invalid_lines = [
        make_csv_line(price="£1"),
        make_csv_line(name='"open'),
        "1,A",
        make_csv_line(price="0"),
        "",
    ]
    write_csv(folder / "good.csv", [HEADER, make_csv_line("1"), *invalid_lines])
    write_csv(folder / "gaps.csv", [HEADER, make_csv_line("2"), make_csv_line("")])
    write_csv(folder / "narrow.csv", [HEADER.removesuffix(",Country"), "3"])
    write_csv(folder / "notes.txt", ["Not data"])
    return str(folder)


def test_ingest_reports_incomplete_files_and_quarantines_bad_lines(
    spark, landing_folder
):
    warehouse = Warehouse.trial(spark)
    for _ in range(2):
        landing.ingest_folder(warehouse, landing_folder)
    assert warehouse.read(landing.DELIVERED_LINES).count() == 4
    assert collect_tuples(warehouse.read(landing.DELIVERED_FILES)) == [
        ("gaps.csv", "accepted", None),
        ("good.csv", "accepted", None),
        ("narrow.csv", "rejected", "country"),
    ]
    quarantine_df = warehouse.read(landing.DELIVERY_QUARANTINE)
    assert collect_tuples(quarantine_df, "file_name", "line_no", "reason") == [
        ("good.csv", 3, "invalid_price"),
        ("good.csv", 4, "broken_quoting"),
        ("good.csv", 5, "wrong_field_count"),
        ("narrow.csv", 2, "incomplete_file"),
    ]


def test_validation_quarantines_entire_failed_file_without_data_loss(
    spark, landing_folder
):
    warehouse = Warehouse.trial(spark)
    landing.validate_folder(warehouse, landing_folder)
    checks = collect_tuples(
        warehouse.read(landing.DELIVERY_CHECK), "file_name", "status"
    )
    assert checks == [("gaps.csv", "failed"), ("good.csv", "warning")]
    assert collect_tuples(warehouse.read(landing.RELEASED_LINES), "invoice_no") == [
        ("1",)
    ]
    quarantined_rows = collect_tuples(
        warehouse.read(landing.DELIVERY_QUARANTINE), "file_name", "reason"
    )
    failed_file_reasons = [
        reason for file_name, reason in quarantined_rows if file_name == "gaps.csv"
    ]
    assert failed_file_reasons == ["file_held_back", "missing_required_value"]
    assert len(quarantined_rows) == 7


def test_folder_without_csv_files_raises(spark, folder_of):
    with pytest.raises(FileNotFoundError, match="no .csv file"):
        landing.csv_folder_ingest(
            spark, folder_of(landing_lines=make_landing_lines("a.txt", [HEADER]))
        )
