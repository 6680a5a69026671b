from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.support.compare import collect_tuples
from tests.support.faults import stopped_at
from tests.support.tables import (
    day,
    make_fact,
    make_forecast_row,
    forecast_run,
    noon,
    product,
)
from tillhouse.plans.upkeep.compaction import describe_months, partition_facts
from tillhouse.plans.upkeep.integrity import check_integrity
from tillhouse.plans.upkeep.lifecycle import delete_unfinished_forecasts
from tillhouse.plans.upkeep.repair import LINK_CHECK, repair_dimensions
from tillhouse.plans.upkeep.restatement import restate_costs
from tillhouse.plans.upkeep.summary import (
    MONTHLY_SUMMARY,
    merge_new_facts,
    build_monthly_summary,
)
from tillhouse.sources.schemas import FACT_SALES, FORECAST_RUN, FORECAST_SALES
from tillhouse.sources.tables import Table


def test_restatement_updates_only_cost_and_profit_and_is_idempotent(warehouse_of):
    warehouse = warehouse_of(
        fact_sales=[
            make_fact(0),
            make_fact(None, unit_cost=None, profit=None),
            make_fact(40, unit_cost=1, profit=123),
            make_fact(0, stock_code="PAN"),
            make_fact(0, stock_code=None, is_return=None, loaded_at=None),
        ],
        dim_product=[product("MUG", unit_cost=1), product("PAN", unit_cost=None)],
    )
    original_df = warehouse.facts()
    with stopped_at("fact_sales"):
        restate_costs(warehouse)
    assert collect_tuples(warehouse.facts()) == collect_tuples(original_df)

    assert collect_tuples(restate_costs(warehouse), "stock_code", "restated_rows") == [
        ("MUG", 2)
    ]
    restated_df = warehouse.facts()
    changed_columns = ("unit_cost", "profit")
    expected = [(1, 1, 9), (2, 1, 9), (3, 1, 123), (4, 6, 4), (5, 6, 4)]
    assert collect_tuples(restated_df, "sales_id", *changed_columns) == expected
    assert collect_tuples(restated_df.drop(*changed_columns)) == collect_tuples(
        original_df.drop(*changed_columns)
    )
    assert restate_costs(warehouse).isEmpty()


def test_incremental_summary_merge_matches_full_rebuild(warehouse_of):
    warehouse = warehouse_of(
        fact_sales=[make_fact(0), make_fact(40, loaded_at=None), make_fact(None)]
    )
    merge_new_facts(warehouse)
    staging_warehouse = warehouse_of(
        fact_sales=[make_fact(1, loaded_at=noon(1)), make_fact(70, loaded_at=noon(2))]
    )
    warehouse.table(FACT_SALES).append(staging_warehouse.facts().drop("sales_id"))

    actions = [
        row[1]
        for row in collect_tuples(merge_new_facts(warehouse), "month_start", "action")
    ]
    assert actions == ["updated", "kept", "inserted"]
    assert collect_tuples(merge_new_facts(warehouse), "action") == [("kept",)] * 3
    assert collect_tuples(warehouse.read(MONTHLY_SUMMARY)) == collect_tuples(
        build_monthly_summary(warehouse.facts())
    )


def test_forecast_cleanup_preserves_completed_runs(warehouse_of):
    warehouse = warehouse_of(
        forecast_run=[forecast_run(1), forecast_run(2, status="running")],
        forecast_sales=[make_forecast_row(run_id=run_id) for run_id in (1, 2, 3)],
    )
    specs = (FORECAST_RUN, FORECAST_SALES)
    completed_rows = [collect_tuples(warehouse.read(spec))[:1] for spec in specs]
    with stopped_at("forecast_run"):
        delete_unfinished_forecasts(warehouse)
    assert [
        collect_tuples(warehouse.read(spec))[:1] for spec in specs
    ] == completed_rows
    delete_unfinished_forecasts(warehouse)
    assert [collect_tuples(warehouse.read(spec)) for spec in specs] == completed_rows


def test_repair_backfills_missing_dimension_members_across_restart(warehouse_of):
    tables = {
        "fact_sales": [
            make_fact(5, stock_code="", unit_cost=0.01, location_id=9),
            make_fact(None, stock_code="", unit_cost=0.02),
            make_fact(5, customer_id="GUEST"),
            make_fact(5, stock_code=None, customer_id=None),
        ],
        "dim_product": [product()],
        "dim_location": [{"country": "Norland"}],
    }
    assert collect_tuples(repair_dimensions(warehouse_of(**tables))) == [
        ("customer", "7", 2, day(5), "Unspecified", None),
        ("customer", "GUEST", 1, day(5), "Norland", None),
        ("date", "2024-01-06", 3, day(5), "Saturday", None),
        ("product", "", 2, day(5), "UNKNOWN", Decimal("0.02")),
    ]

    warehouse = warehouse_of(**tables)
    assert ("reference:fact_sales.date_id", 3) in collect_tuples(
        check_integrity(warehouse, dates=True)
    )
    with stopped_at("dim_customer"):
        repair_dimensions(warehouse)
    assert collect_tuples(repair_dimensions(warehouse), "member") == [
        ("7",),
        ("GUEST",),
    ]
    post_repair_checks_df = warehouse.read(LINK_CHECK).where("moment = 'after'")
    assert collect_tuples(
        post_repair_checks_df, "fact_column", "null_rows", "unknown_rows"
    ) == [
        ("customer_id", 1, 0),
        ("date_id", 1, 0),
        ("location_id", 0, 1),
        ("stock_code", 1, 0),
    ]


def test_partitioning_preserves_facts_and_splits_months_by_target_file_size(
    warehouse_of,
):
    warehouse = warehouse_of(
        fact_sales=[make_fact(0)] * 900 + [make_fact(40), make_fact(None)]
    )
    original_rows = collect_tuples(warehouse.facts())
    table = warehouse.table(FACT_SALES)
    for num_files in (4, 1):
        months_df = describe_months(
            partition_facts(warehouse, table.size_in_bytes() // num_files + 1)
        )
        file_counts = dict(collect_tuples(months_df, "period", "file_count"))
        assert file_counts == {"2024-01": num_files, "2024-02": 1, "undated": 1}
        assert collect_tuples(warehouse.facts()) == original_rows


def test_rewrite_sorts_at_most_one_month_per_task(warehouse_of):
    warehouse = warehouse_of(
        fact_sales=[
            make_fact(0),
            make_fact(1),
            make_fact(40),
            make_fact(70),
            make_fact(None),
        ]
    )
    output_files = partition_facts(warehouse).inputFiles()
    task_ids = {path.rpartition("/part-")[2][:5] for path in output_files}
    assert len(output_files) == len(task_ids) == 4


def test_mismatched_rewrite_does_not_replace_fact_table(warehouse_of):
    warehouse = warehouse_of(fact_sales=[make_fact(0), make_fact(40)])
    original_store = Table._store

    def store_corrupted_rows(table, df, *args):
        original_store(table, df.replace("MUG", "JUG"), *args)

    with patch.object(Table, "_store", store_corrupted_rows), pytest.raises(
        RuntimeError, match="differ"
    ):
        partition_facts(warehouse)
    assert collect_tuples(warehouse.facts(), "stock_code") == [("MUG",)] * 2
