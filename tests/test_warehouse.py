from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from tests.support.compare import collect_tuples
from tests.support.tables import day, make_fact, product
from tillhouse import Warehouse, files
from tillhouse.functions.dates import DayRange
from tillhouse.plans.upkeep.compaction import partition_facts
from tillhouse.plans.upkeep.lifecycle import compact, reset_warehouse, get_table_sizes
from tillhouse.scratch import Scratch, get_scratch_root
from tillhouse.sources import schemas
from tillhouse.sources.schemas import DIM_PRODUCT, FACT_SALES, TableSpec
from tillhouse.sources.tables import MissingTableError, WriteConflictError

NOTES = TableSpec(
    "notes",
    {
        "note_id": "bigint",
        "text": "string",
        "state": "string",
        "written_at": "timestamp_ntz",
    },
    serial="note_id",
    stamped="written_at",
    defaults={"state": "open"},
)


@pytest.fixture
def notes(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).table(NOTES)


def texts(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def snapshot_files(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_missing_table_raises_on_read_but_not_on_read_or_empty(notes):
    with pytest.raises(MissingTableError):
        notes.read()
    assert notes.read_or_empty().columns == list(NOTES.columns)


def test_append_populates_increasing_ids_timestamps_and_defaults(spark, notes):
    first_batch = notes.append(texts(spark, *"abcdefghij")).collect()
    notes.append(texts(spark))
    second_batch = notes.append(texts(spark, "k")).collect()
    assert len({row.note_id for row in first_batch}) == 10
    assert second_batch[0].note_id > max(row.note_id for row in first_batch)
    assert all(row.state == "open" and row.written_at for row in notes.read().collect())


def test_replacing_table_from_itself_preserves_existing_snapshots(spark, notes):
    notes.append(texts(spark, "a", "b"))
    snapshot_df = notes.read()
    notes.replace(snapshot_df.where("text = 'a'"))
    notes.append(texts(spark, "c"))
    assert collect_tuples(notes.read(), "text") == [("a",), ("c",)]
    assert collect_tuples(snapshot_df, "text") == [("a",), ("b",)]


def test_failed_write_is_not_visible_to_readers(spark, notes):
    notes.append(texts(spark, "a"))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('disk full'), 'x') AS text"
    )
    with pytest.raises(Exception, match="disk full"):
        notes.replace(failing_df)
    notes.append(texts(spark, "b"))
    assert collect_tuples(notes.read(), "text") == [("a",), ("b",)]


def test_read_ignores_files_without_success_marker(spark, notes):
    stored_df = notes.append(texts(spark, "a"))
    writer = stored_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{notes.folder}/write=00000002-append")
    assert notes.read().count() == 1


def test_labelled_append_is_idempotent(spark, notes):
    for label in ("batch1", "batch1", "batch11"):
        notes.append(texts(spark, label), label)
    assert collect_tuples(notes.read(), "text") == [("batch1",), ("batch11",)]


def test_date_range_read_prunes_to_matching_month_and_null_partitions(warehouse_of):
    warehouse = warehouse_of(
        fact_sales=[
            make_fact(0),
            make_fact(35),
            make_fact(40),
            make_fact(70),
            make_fact(None),
        ]
    )
    table = warehouse.table(FACT_SALES)
    february = DayRange(day(33), day(36))
    partition_facts(warehouse)
    scan = (
        table.read(february)._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert scan.selectedPartitions().partitionCount() == 2
    assert collect_tuples(table.read(february), "date_id") == [(day(35),), (None,)]
    assert collect_tuples(warehouse.facts(february), "date_id") == [(day(35),)]


def test_latest_day_reflects_exports_appends_and_replacements(warehouse_of):
    warehouse = warehouse_of(fact_sales=[make_fact(3), make_fact(59), make_fact(None)])
    table = warehouse.table(FACT_SALES)
    exported_df = warehouse.facts()
    table.append(exported_df.where("sales_id != 2"))
    assert warehouse.latest_day() == day(59)
    table.append(exported_df.withColumn("date_id", exported_df["date_id"] + 31))
    assert warehouse.latest_day() == day(90)
    table.replace(exported_df.where("sales_id != 2"))
    assert warehouse.latest_day() == day(3)


def test_trial_latest_day_is_unchanged_by_appending_older_months(spark, warehouse_of):
    base = warehouse_of(fact_sales=[make_fact(40), make_fact(171)])
    partition_facts(base)
    trial = Warehouse.trial(spark, base.root)
    trial.table(FACT_SALES).append(base.facts().where("sales_id = 1"))
    assert trial.latest_day() == day(171)


def test_concurrent_write_raises_conflict_without_data_loss(spark, tmp_path, notes):
    notes.append(texts(spark, "a"))
    other_writer = Warehouse(spark, str(tmp_path)).table(NOTES)
    stale_df = notes.read()
    other_writer.append(texts(spark, "b"))
    with pytest.raises(WriteConflictError):
        notes.replace(stale_df)
    with pytest.raises(WriteConflictError):
        notes.replace(
            notes.read(), check=lambda _: other_writer.append(texts(spark, "c"))
        )
    assert collect_tuples(notes.read(), "text") == [("a",), ("b",), ("c",)]


def test_reads_and_writes_do_not_list_old_version_folders(spark, notes):
    with patch("tillhouse.files.matching", side_effect=AssertionError):
        for text in "abc":
            notes.replace(texts(spark, text))
        notes.append(texts(spark, "d"), label="batch1")
        assert collect_tuples(notes.read(), "text") == [("c",), ("d",)]


def test_find_last_file_number_returns_highest_number(spark, tmp_path):
    for number in range(20):
        assert files.find_last_file_number(spark, str(tmp_path)) == number
        (tmp_path / str(number + 1)).touch()


def test_upserted_rows_are_visible_before_and_after_compaction(warehouse_of):
    table = warehouse_of(dim_product=[product("A"), product("B")]).table(DIM_PRODUCT)
    product_a_df = table.read().where("stock_code = 'A'")
    table.update(product_a_df.replace("Old A", "Older"))
    table.update(
        product_a_df.replace("Old A", "New").union(product_a_df.replace("A", "C"))
    )
    for expected_folder_count in (2, 1):
        assert collect_tuples(table.read(), "description") == [
            ("New",),
            ("Old A",),
            ("Old B",),
        ]
        assert table.folder_count() == expected_folder_count
        table.compact(most_appends=1)


def test_parameterized_sql_can_query_core_table_views(warehouse_of):
    warehouse = warehouse_of(
        fact_sales=[make_fact(revenue=5), make_fact(revenue=9)], dim_product=[product()]
    )
    statement = """SELECT description, revenue FROM fact_sales JOIN dim_product USING (stock_code)
        WHERE revenue > :least"""
    warehouse.create_views()
    assert collect_tuples(warehouse.spark.sql(statement, args={"least": 6})) == [
        ("Old MUG", 9)
    ]


def test_trial_reads_base_warehouse_without_modifying_it(spark, warehouse_of):
    base = warehouse_of(dim_product=[product("A")])
    base.table(DIM_PRODUCT).append(base.read(DIM_PRODUCT).replace("A", "B"))
    files_before = snapshot_files(base.root)
    trial = Warehouse.trial(spark, base.root)
    assert trial.read(DIM_PRODUCT).count() == 2
    reset_warehouse(trial)
    assert trial.read(DIM_PRODUCT).isEmpty()
    assert snapshot_files(base.root) == files_before


def test_reset_warehouse_is_atomic_and_idempotent(spark, warehouse_of):
    warehouse = warehouse_of(
        fact_sales=[make_fact()], etl_control=[{"last_loaded_date": day(0)}]
    )
    warehouse.table(NOTES).append(texts(spark, "a"))
    with patch("tillhouse.files.touch", side_effect=OSError), pytest.raises(OSError):
        reset_warehouse(warehouse)
    assert warehouse.facts().count() == 1

    for _ in range(2):
        reset_warehouse(warehouse)
        assert collect_tuples(get_table_sizes(warehouse).where("row_count > 0")) == [
            ("etl_control", 1, 2)
        ]
        assert collect_tuples(warehouse.read(schemas.ETL_CONTROL)) == [(1, None)]
        assert not warehouse.table(NOTES).exists()
        for spec in schemas.WAREHOUSE_TABLES:
            assert warehouse.read(spec).dtypes == list(spec.columns.items())


def test_compaction_merges_only_new_appends_and_returns_superseded_folders(
    warehouse_of,
):
    warehouse = warehouse_of(fact_sales=[make_fact(0), make_fact(None)])
    table = warehouse.table(FACT_SALES)
    exported_df = warehouse.facts().drop("sales_id")
    for merge_count in (1, 2):
        table.append(exported_df)
        table.append(exported_df)
        rows_before = collect_tuples(table.read())
        assert len(compact(warehouse, most_appends=2)) == 2 * (merge_count - 1)
        superseded = compact(warehouse, most_appends=1)
        assert (len(superseded), table.folder_count()) == (2 * merge_count, merge_count)
        assert collect_tuples(table.read()) == rows_before
    assert table.read().select("sales_id").distinct().count() == 10
    assert not any(
        folder.split("/")[-1] in str(table.read().inputFiles()) for folder in superseded
    )


def test_scratch_dir_uses_shared_root_and_deletes_only_its_own_files(spark):
    with Scratch(spark) as other_scratch:
        retained_df = other_scratch.materialize(spark.range(3))
        with Scratch(spark) as scratch:
            file_path = Path(
                urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
            )
            assert file_path.is_relative_to(urlparse(get_scratch_root(spark)).path)
        assert not file_path.exists()
        assert retained_df.count() == 3


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
