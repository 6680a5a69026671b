import pytest

from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_tuples,
)
from tests.support.faults import stopped_at
from tests.support.metrics import recorded_steps
from tests.support.tables import (
    HEADER,
    day,
    make_fact,
    expected_row_key,
    line,
    product,
    write_csv,
    write_table,
)
from tillhouse import Warehouse
from tillhouse.functions.dates import DayRange
from tillhouse.plans.dashboard.leaders import top_products
from tillhouse.plans.intake.cleaning import LINE_QUARANTINE, source_row_keys
from tillhouse.plans.intake.quality import (
    SourceCounts,
    count_duplicate_keys,
    evaluate_checks,
    flag_duplicate_keys,
)
from tillhouse.plans.load import loader, sql
from tillhouse.plans.load.delivered import load_deliveries
from tillhouse.plans.load.dimensions import dim_location_extend
from tillhouse.plans.load.facts import LINE_COLUMNS
from tillhouse.plans.load.loader import LoadOptions, load_late_lines, run_load
from tillhouse.plans.load.mark import get_pending_ranges, read_mark
from tillhouse.plans.upkeep.integrity import check_integrity
from tillhouse.scratch import Scratch
from tillhouse.sources import schemas
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.invoices import source_path

SOURCE_LINES = [
    line(0),
    line(0),
    line(1, invoice_no="C101", quantity=-1, price=7),
    line(9, stock_code="PAN", customer_id=None, country=None),
    line(25, price=9, customer_id="8.0", country="Zed"),
]
EXPECTED_KEYS = sorted(
    [
        (expected_row_key(SOURCE_LINES[0], 1),),
        *((expected_row_key(row),) for row in SOURCE_LINES[1:]),
    ]
)


def load(warehouse, **options):
    return run_load(warehouse, source_path(warehouse.root), LoadOptions(**options))


def assert_integrity(warehouse):
    assert (
        collect_tuples(check_integrity(warehouse, dates=True).where("violations > 0"))
        == []
    )


@pytest.mark.parametrize(
    "mark, chunk_days, expected",
    [
        (None, 0, [(5, 40)]),
        (None, 30, [(5, 34), (35, 40)]),
        (37, 30, [(38, 40)]),
        (-30, 30, [(-29, 0), (1, 30), (31, 40)]),
        (40, 0, []),
        (99, 30, []),
    ],
)
def test_pending_ranges_span_watermark_to_last_source_day(mark, chunk_days, expected):
    ranges = get_pending_ranges(mark and day(mark), [day(40), day(5)], chunk_days)
    assert ranges == [DayRange(day(first), day(last)) for first, last in expected]


def test_row_keys_are_independent_of_row_order(spark, folder_of):
    for rows in (SOURCE_LINES, SOURCE_LINES[::-1]):
        keyed_df = source_row_keys(spark, folder_of(invoice_lines=rows))
        assert collect_tuples(keyed_df, "source_row_key") == EXPECTED_KEYS


def test_duplicate_keys_fail_uniqueness_check(spark):
    keyed_df = spark.range(5).selectExpr(
        "0 AS digest", "concat('0-', id % 3) AS source_row_key"
    )
    duplicate_count = count_duplicate_keys(flag_duplicate_keys(keyed_df))
    failed_checks = [
        c
        for c in evaluate_checks(SourceCounts(5, 5, 0, 0, {}), duplicate_count)
        if c.status != "passed"
    ]
    assert [(c.check_name, c.observed_value, c.status) for c in failed_checks] == [
        ("unique_source_row_keys", 2, "failed")
    ]


def test_initial_load_builds_valid_star_schema_and_rerun_is_idempotent(warehouse_of):
    warehouse = warehouse_of(invoice_lines=[*SOURCE_LINES, line(price=0)])
    load(warehouse)
    assert read_mark(warehouse) == day(25)
    table_specs = (
        schemas.FACT_SALES,
        schemas.DIM_PRODUCT,
        schemas.DIM_CUSTOMER,
        schemas.DIM_DATE,
    )
    before = [collect_tuples(warehouse.read(spec)) for spec in table_specs]

    load(warehouse)
    assert [collect_tuples(warehouse.read(spec)) for spec in table_specs] == before
    assert_integrity(warehouse)
    log_df = warehouse.read(schemas.ETL_RUN_LOG).where("finished_at > started_at")
    columns = ("run_id", "status", "source_rows", "rejected_rows", "inserted_fact_rows")
    assert collect_tuples(log_df, *columns) == [
        (1, "completed", 6, 1, 5),
        (2, "completed", 6, 1, 0),
    ]
    check_counts_df = (
        warehouse.read(schemas.ETL_QUALITY_CHECK).groupBy("run_id").count()
    )
    assert collect_tuples(check_counts_df) == [(1, 5), (2, 5)]


def test_missing_required_value_blocks_load_only_in_strict_mode(warehouse_of):
    warehouse = warehouse_of(invoice_lines=[*SOURCE_LINES, line(stock_code=None)])
    load(warehouse)
    log_entry = warehouse.read(schemas.ETL_RUN_LOG).first()
    assert (
        log_entry.status == "failed"
        and "required_fact_values_present" in log_entry.error_message
    )
    assert warehouse.facts().isEmpty() and warehouse.read(schemas.DIM_PRODUCT).isEmpty()
    assert read_mark(warehouse) is None

    load(warehouse, strict=False)
    assert collect_tuples(warehouse.facts(), "source_row_key") == EXPECTED_KEYS
    quarantine_df = warehouse.read(LINE_QUARANTINE)
    quarantined_rows = collect_tuples(
        quarantine_df, "run_id", "row_no", "description", "reason"
    )
    assert quarantined_rows == [
        (run_id, 6, "Blue mug", "missing_required_value") for run_id in (1, 2)
    ]
    checks_df = warehouse.read(schemas.ETL_QUALITY_CHECK).where(
        "check_name LIKE 'required%'"
    )
    assert collect_tuples(checks_df, "observed_value", "status") == [
        (1, "failed"),
        (1, "warning"),
    ]


def test_malformed_csv_lines_remain_quarantined_with_text_and_reason(spark, tmp_path):
    # The malformed lines are synthetic.
    valid_line = "1,A,Mug,2,2024-01-05,1.50,7,Norland"
    malformed_lines = {
        valid_line.replace("1.50", "free"): "invalid_price",
        "1,A": "wrong_field_count",
    }
    warehouse = Warehouse.trial(spark)
    run_load(
        warehouse, write_csv(tmp_path / "a.csv", [HEADER, valid_line, *malformed_lines])
    )
    run_load(warehouse, write_csv(tmp_path / "b.csv", [HEADER, valid_line]))
    assert (
        dict(collect_tuples(warehouse.read(LINE_QUARANTINE), "text", "reason"))
        == malformed_lines
    )


def test_part_file_with_missing_column_fails_before_watermark_advances(spark, tmp_path):
    partial_schema = {
        name: data_type
        for name, data_type in schemas.SOURCE_FIELDS.items()
        if name != "customer_id"
    }
    write_table(tmp_path / "a.parquet", schemas.SOURCE_FIELDS, SOURCE_LINES)
    write_table(tmp_path / "b.parquet", partial_schema, SOURCE_LINES)
    warehouse = Warehouse.trial(spark)
    with pytest.raises(ValueError, match="b.parquet has no column for customer_id"):
        run_load(warehouse, str(tmp_path))
    assert read_mark(warehouse) is None


def test_load_scans_source_five_times_and_shuffles_few_existing_keys(
    spark, warehouse_of
):
    null_date_fact = make_fact(None, source_row_key=expected_row_key(SOURCE_LINES[2]))
    wrong_date_fact = make_fact(-9, source_row_key=expected_row_key(SOURCE_LINES[3]))
    existing_facts = [*[make_fact(1)] * 20_000, null_date_fact, wrong_date_fact]
    warehouse = warehouse_of(invoice_lines=SOURCE_LINES, fact_sales=existing_facts)
    with recorded_steps(spark) as steps:
        assert load(warehouse).record.inserted_fact_rows == len(SOURCE_LINES) - 2
    assert len([step for step in steps if step.scans("invoice_date")]) == 5
    assert (
        0
        < max(step.rows for step in steps if step.description.startswith("Exchange"))
        < 50
    )


def test_resent_lines_are_deduplicated_before_computing_unit_cost(spark, tmp_path):
    low_price_line, high_price_line = (
        f"1,NEW,Pan,1,1/2/2024 9:00,{price},7,Norland" for price in (10, 100)
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    costs = set()
    for names in (["a", "a again"], ["a once more"]):
        write_csv(tmp_path / "landing" / "b.csv", [HEADER, high_price_line])
        for name in names:
            write_csv(tmp_path / "landing" / f"{name}.csv", [HEADER, low_price_line])
        parsed = Deliveries.in_folder(spark, str(tmp_path / "landing"), Scratch(spark))
        load_deliveries(warehouse, parsed)
        costs.update(collect_tuples(warehouse.read(schemas.DIM_PRODUCT), "unit_cost"))
    ((cost,),) = costs
    assert 0.4 * 55 <= cost <= 0.7 * 55
    assert set(collect_tuples(top_products(spark, warehouse.root), "profit")) == {
        (110 - 2 * cost,)
    }


def test_load_error_is_logged_and_raised(warehouse_of):
    warehouse = warehouse_of()
    with pytest.raises(FileNotFoundError):
        run_load(warehouse, f"{warehouse.root}/lost.csv")
    log_entry = warehouse.read(schemas.ETL_RUN_LOG).first()
    assert (
        log_entry.status == "failed"
        and "lost.csv" in log_entry.error_message
        and log_entry.finished_at
    )


@pytest.mark.parametrize(
    "table", ["dim_product", "dim_location", "fact_sales", "etl_control"]
)
def test_rerun_completes_load_interrupted_at_any_write(warehouse_of, table):
    warehouse = warehouse_of(invoice_lines=SOURCE_LINES)
    with stopped_at(table):
        load(warehouse)
    assert read_mark(warehouse) is None
    load(warehouse)
    assert collect_tuples(warehouse.facts(), "source_row_key") == EXPECTED_KEYS
    assert_integrity(warehouse)


def test_chunked_load_with_resumed_backfill_matches_full_load(warehouse_of):
    full = warehouse_of(invoice_lines=SOURCE_LINES)
    chunked = warehouse_of(invoice_lines=SOURCE_LINES)
    load(full)

    assert load(chunked, chunk_days=5).record.inserted_fact_rows == 3
    with stopped_at("etl_control", occurrence=3):
        load(chunked, chunk_days=5, backfill=True)
    assert read_mark(chunked) == day(14)
    resumed = load(chunked, chunk_days=5, backfill=True)
    assert [chunk.days.first for chunk in resumed.chunks] == [day(15), day(20), day(25)]
    assert collect_tuples(chunked.facts(), *LINE_COLUMNS) == collect_tuples(
        full.facts(), *LINE_COLUMNS
    )
    assert_integrity(chunked)


def test_each_backfill_chunk_is_split_across_multiple_tasks(
    warehouse_of, configure, monkeypatch
):
    monkeypatch.setattr(loader, "STAGED_ROW_GROUP_BYTES", 10_000, raising=False)
    configure(
        {
            "spark.sql.files.openCostInBytes": "1k",
            "spark.sql.files.minPartitionNum": "4",
        }
    )
    warehouse = warehouse_of(
        invoice_lines=[line(n % 10, quantity=n) for n in range(4000)]
    )
    first_df, second_df = (
        chunk.facts for chunk in load(warehouse, chunk_days=5, backfill=True).chunks
    )
    for facts_df in (first_df, second_df):
        assert facts_df.count() == 2000 and len(facts_df.inputFiles()) >= 3
    assert max(collect_tuples(first_df, "sales_id")) < min(
        collect_tuples(second_df, "sales_id")
    )


def test_new_unit_cost_updates_dimension_but_not_existing_facts(warehouse_of):
    warehouse = warehouse_of(
        invoice_lines=SOURCE_LINES, fact_sales=[make_fact(-5)], dim_product=[product()]
    )
    existing_facts = collect_tuples(warehouse.facts())
    load(warehouse)
    assert collect_tuples(warehouse.facts().where("sales_id = 1")) == existing_facts
    mug = warehouse.read(schemas.DIM_PRODUCT).where("stock_code = 'MUG'").first()
    assert (mug.description, mug.first_seen_date) == ("Blue mug", day(-99))
    assert 0.4 * 6 <= mug.unit_cost <= 0.7 * 6


def test_late_arriving_lines_are_loaded_once_without_advancing_watermark(warehouse_of):
    warehouse = warehouse_of(
        invoice_lines=SOURCE_LINES,
        fact_sales=[
            make_fact(
                0, source_row_key=expected_row_key(SOURCE_LINES[0]), location_id=None
            )
        ],
        dim_product=[product()],
        etl_control=[{"last_loaded_date": day(10)}],
    )
    source = source_path(warehouse.root)
    late_df = load_late_lines(warehouse, source)
    assert collect_tuples(late_df, "stock_code", "unit_cost") == [
        ("MUG", 1),
        ("MUG", 1),
        ("PAN", None),
    ]
    assert load_late_lines(warehouse, source).isEmpty()
    assert read_mark(warehouse) == day(10)
    assert_integrity(warehouse)


@pytest.mark.parametrize(
    "tables, coalescing", [("sample", "true"), ("awkward", "false")]
)
def test_new_countries_get_higher_ids_in_name_order(
    spark, request, configure, tables, coalescing
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalescing})
    folder = request.getfixturevalue(tables)
    locations_df = dim_location_extend(spark, folder)
    expected = run_sql(folder, sql.LOCATION_LINE_COUNTS)
    assert_same_rows(collect_rows(locations_df.drop("location_id")), expected)

    existing_locations = collect_rows(
        locations_df.where("NOT is_new").select("location_id", "country")
    )
    assert_same_rows(existing_locations, run_sql(folder, "SELECT * FROM dim_location"))
    new_ids = [row[1] for row in collect_tuples(locations_df.where("is_new"))]
    assert new_ids == sorted(set(new_ids))
    assert new_ids[0] > max(row["location_id"] for row in existing_locations)
