import os
from itertools import count
from unittest.mock import patch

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
from tillhouse.plans.upkeep.integrity import check_integrity
from tillhouse.scratch import Scratch
from tillhouse.sources.schemas import DIM_PRODUCT, FACT_SALES, INVOICE_LINES, to_ddl
from tillhouse.streaming import loads, products, sql, totals, watches
from tillhouse.streaming.inputs import replay_table, read_parquet_stream
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.live import LiveTable


class Inbox:
    """A streaming source that reads one Parquet file per micro-batch from a directory."""

    def __init__(self, spark, folder, spec):
        folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(folder), to_ddl(spec.stored_columns), files_per_batch=1
        )
        self._folder = folder
        self._spec = spec
        self._numbers = count()

    def deliver(self, *rows: dict) -> None:
        """Add a file atomically: write to a dot-prefixed path, which Spark ignores, then rename."""
        staging_path = self._folder / ".incoming"
        write_table(staging_path, self._spec.columns, rows)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")


@pytest.fixture
def lines_inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "lines", INVOICE_LINES)


RESUMABLE_JOBS = {
    "daily": (totals.daily_kpis_job, totals.DAILY_KPIS.read, sql.STREAM_DAILY_KPIS),
    "weekly": (
        totals.weekly_revenue_job,
        totals.weekly_revenue,
        sql.STREAM_WEEKLY_SKU_REVENUE,
    ),
    "orders": (
        totals.customer_orders_job,
        totals.CUSTOMER_ORDERS.read,
        sql.STREAM_CUSTOMER_ORDERS,
    ),
    "quality": (
        totals.quality_monitor_job,
        totals.SOURCE_QUALITY.read,
        sql.STREAM_QUALITY_MONITOR,
    ),
    "margins": (
        watches.margin_watch_job,
        watches.open_margin_drops,
        sql.STREAM_MARGIN_WATCH,
    ),
    "tracking": (
        watches.forecast_tracking_job,
        watches.forecast_tracking,
        sql.STREAM_FORECAST_TRACKING,
    ),
}


@pytest.mark.parametrize(
    "make_job, read, statement", RESUMABLE_JOBS.values(), ids=RESUMABLE_JOBS
)
def test_reprocessing_written_batch_after_restart_is_idempotent(
    spark, awkward, make_job, read, statement
):
    spec = FACT_SALES if make_job.__module__ == watches.__name__ else INVOICE_LINES
    warehouse = Warehouse.trial(spark, awkward)
    job = make_job(warehouse, replay_table(spark, awkward, spec))
    with stopped_at(job.name, "after", occurrence=2):
        job.catch_up()
    job.catch_up()
    assert_same_rows(collect_rows(read(warehouse)), run_sql(awkward, statement))


def test_table_with_many_files_is_replayed_in_place(spark, tmp_path):
    for part_no in range(12):
        path = tmp_path / "invoice_lines.parquet" / f"{part_no}.parquet"
        write_table(path, INVOICE_LINES.columns, [line(part_no, row_no=part_no)])
    job = totals.daily_kpis_job(
        Warehouse.trial(spark), replay_table(spark, str(tmp_path), INVOICE_LINES)
    )
    query = job.start()
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert str(tmp_path) in query.lastProgress["sources"][0]["description"]


def test_large_table_is_replayed_in_place_regardless_of_writer(spark, warehouse_of):
    warehouse = warehouse_of(fact_sales=[make_fact(0), make_fact(40), make_fact(None)])
    for _ in range(2):
        warehouse.table(FACT_SALES).append(warehouse.facts().drop("sales_id"))
    stream_df = replay_table(spark, warehouse.root, FACT_SALES, most_copied_bytes=0)
    replayed_rows = []
    query = StreamJob(
        warehouse,
        "all",
        stream_df,
        lambda batch_df, _: replayed_rows.extend(collect_rows(batch_df)),
    ).start()
    query.awaitTermination()
    assert_same_rows(replayed_rows, collect_rows(warehouse.facts()))
    assert all(
        warehouse.root in source["description"]
        for source in query.lastProgress["sources"]
    )


def test_tracking_pushes_down_week_filter_and_uses_given_state_partitions(
    spark, sample, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    stream_df = replay_table(spark, sample, FACT_SALES)
    job = watches.forecast_tracking_job(Warehouse.trial(spark, sample), stream_df)
    query = job.start(state_partitions=3)
    query.awaitTermination()
    assert "GreaterThanOrEqual(date_id," in query._jsq.explainInternal(False)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_product_upsert_writes_only_changed_rows(spark, warehouse_of, lines_inbox):
    warehouse = warehouse_of(
        dim_product=[product(code) for code in ("MUG", "PAN", "POT")]
    )
    lines_inbox.deliver(line(), line(stock_code="PAN", description="Old PAN"))
    lines_inbox.deliver(line(row_no=9))
    products.product_upsert_job(warehouse, lines_inbox.stream).catch_up()
    _, changes_path = warehouse.table(DIM_PRODUCT).locations()
    assert collect_tuples(spark.read.parquet(changes_path), "description") == [
        ("Blue mug",)
    ]


def test_trial_replay_ignores_existing_output_of_same_stream(
    spark, warehouse_of, lines_inbox
):
    warehouse = warehouse_of(invoice_lines=[line(0)])
    lines_inbox.deliver(line(5))
    totals.daily_kpis_job(warehouse, lines_inbox.stream).catch_up()
    assert collect_tuples(
        totals.stream_daily_kpis(spark, warehouse.root), "date_id"
    ) == [(day(0),)]


def test_invoice_split_across_micro_batches_is_counted_once(spark, lines_inbox):
    warehouse = Warehouse.trial(spark)
    query = totals.customer_orders_job(warehouse, lines_inbox.stream).start(
        every="1 second"
    )
    try:
        for invoice_no, segment in (
            ("1", "one_time"),
            ("1", "one_time"),
            ("2", "repeat"),
        ):
            lines_inbox.deliver(line(invoice_no=invoice_no))
            query.processAllAvailable()
            assert collect_tuples(
                totals.CUSTOMER_ORDERS.read(warehouse), "segment"
            ) == [(segment,)]
    finally:
        query.stop()


def test_live_table_returns_latest_values_before_and_after_compaction(spark):
    table = LiveTable("scores", {"name": "string"}, {"score": "int"}, fold_after=3)
    warehouse, expected = Warehouse.trial(spark), {}
    for changes in ({"a": 1, "b": 1}, {"a": None}, {"c": 3}, {"b": 4}):
        table.update(
            warehouse, spark.createDataFrame(changes.items(), "name string, score int")
        )
        expected |= changes
        assert dict(collect_tuples(table.read(warehouse))) == expected
    assert warehouse.table(table.spec).folder_count() == 2


def test_late_arriving_row_retracts_margin_drop(spark, tmp_path, warehouse_of):
    warehouse = warehouse_of(dim_product=[product()])
    source = Inbox(spark, tmp_path / "facts", FACT_SALES)
    job = watches.margin_watch_job(warehouse, source.stream)
    source.deliver(make_fact(0, 100, 50), make_fact(7, 100, 20))
    job.catch_up()
    assert collect_tuples(watches.open_margin_drops(warehouse)) == [
        ("MUG", day(7), 100, 100, 30.0)
    ]
    source.deliver(make_fact(1, 100, 0))
    job.catch_up()
    assert watches.open_margin_drops(warehouse).isEmpty()


def test_new_product_first_seen_date_is_backdated_across_restart(
    warehouse_of, lines_inbox
):
    warehouse = warehouse_of(dim_product=[product(first_seen_date=day(50))])
    job = products.product_upsert_job(warehouse, lines_inbox.stream)
    lines_inbox.deliver(
        line(9, row_no=8), line(9, row_no=9, stock_code="PAN", description="Later")
    )
    with stopped_at("dim_product", "after"):
        job.catch_up()
    lines_inbox.deliver(
        line(2, row_no=10), line(2, row_no=1, stock_code="PAN", description=None)
    )
    job.catch_up()
    assert collect_tuples(products.products_with_line_counts(warehouse)) == [
        ("MUG", "Blue mug", 1, day(50), 2),
        ("PAN", "UNKNOWN", None, day(2), 2),
    ]


@pytest.mark.parametrize("when", ["before", "after"])
def test_duplicate_lines_are_numbered_across_batches_and_restarts(
    warehouse_of, lines_inbox, when
):
    existing_fact = make_fact(
        source_row_key=expected_row_key(line(), 1), location_id=None
    )
    warehouse = warehouse_of(
        fact_sales=[existing_fact], etl_control=[{"last_loaded_date": day(99)}]
    )
    job = loads.fact_load_job(warehouse, lines_inbox.stream)
    for _ in range(2):
        lines_inbox.deliver(line(), line(), line(price=None))
    with stopped_at("fact_sales", when, occurrence=2):
        job.catch_up()
    job.catch_up()
    keys = collect_tuples(warehouse.facts(), "source_row_key")
    assert keys == [(expected_row_key(line(), ordinal),) for ordinal in range(4)]
    assert warehouse.read(loads.STREAMED_LINE_QUARANTINE).count() == 2
    assert check_integrity(warehouse).where("violations > 0").isEmpty()


def test_deliveries_load_exactly_once_across_renames_splits_and_restarts(
    spark, tmp_path
):
    # Both the valid and invalid lines are synthetic test data.
    row = "1,A,Mug,2,2024-01-01 09:30:00,1.50,7.0,Norland"
    write_csv(tmp_path / "monday.csv", [HEADER, row, row, "1,A"])
    write_csv(tmp_path / "narrow.csv", ["Invoice", "2"])
    warehouse = Warehouse.trial(spark)
    job = loads.landing_job(warehouse, str(tmp_path))
    with stopped_at("landed_lines", "after"):
        job.catch_up()

    write_csv(tmp_path / "monday again.csv", [HEADER, row.replace("7.0", "7"), row])
    write_csv(tmp_path / "delivery=week.csv/part=0/lines", [HEADER, row])
    job.catch_up()
    assert collect_tuples(loads.landed_by_day(warehouse)) == [(day(0), 2, 0, 6)]

    late_file_path = write_csv(
        tmp_path / "delivery=week.csv/part=1/lines", [HEADER, row, row]
    )
    os.utime(late_file_path, (1e9, 1e9))
    for _ in range(2):
        job.catch_up()
    assert collect_tuples(loads.landed_by_day(warehouse)) == [(day(0), 3, 0, 9)]
    assert collect_tuples(
        warehouse.read(loads.LANDED_QUARANTINE), "file_name", "reason"
    ) == [
        ("monday.csv", "wrong_field_count"),
        ("narrow.csv", "incomplete_file"),
    ]


def test_batch_shuffles_only_matching_ledger_entries(spark, warehouse_of, lines_inbox):
    warehouse = warehouse_of()
    job = loads.fact_load_job(warehouse, lines_inbox.stream)
    lines_inbox.deliver(*(line(quantity=n) for n in range(500)))
    job.catch_up()
    lines_inbox.deliver(line(quantity=7))
    with recorded_steps(spark) as steps:
        job.catch_up()
    assert (expected_row_key(line(quantity=7), 1),) in collect_tuples(
        warehouse.facts(), "source_row_key"
    )
    assert (
        0
        < max(step.rows for step in steps if step.description.startswith("Exchange"))
        < 50
    )


def test_batch_materializes_lines_once_without_description_column(
    warehouse_of, lines_inbox
):
    lines_inbox.deliver(line())
    original_materialize = Scratch.materialize
    with patch.object(
        Scratch, "materialize", autospec=True, side_effect=original_materialize
    ) as spy:
        loads.fact_load_job(warehouse_of(), lines_inbox.stream).catch_up()
    materialized_columns = [call.args[1].columns for call in spy.call_args_list]
    assert [
        "description" in columns
        for columns in materialized_columns
        if "invoice_no" in columns
    ] == [False]
