"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.support.metrics import recorded_steps
from tillhouse import Warehouse
from tillhouse.plans.alerts.hindsight import demand_alert_outcomes, margin_alert_replay
from tillhouse.plans.alerts.margins import margin_alert_messages
from tillhouse.plans.dashboard import customers, headlines, leaders, outlook, returns
from tillhouse.plans.forecast.backtests import forecast_history_replay
from tillhouse.plans.forecast.baseline import forecast_products
from tillhouse.plans.forecast.history import load_weekly_history
from tillhouse.plans.intake.cleaning import (
    clean_source_lines,
    clean_invoice_lines,
    with_row_keys,
)
from tillhouse.plans.load.audit import load_audit_history
from tillhouse.plans.load.facts import build_new_facts
from tillhouse.plans.upkeep.restatement import restate_facts
from tillhouse.sources.invoices import read_exported_source
from tillhouse.sources.schemas import DIM_PRODUCT


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df) -> str:
    return " ".join(
        re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_executed_plan(df))
    )


@pytest.mark.parametrize(
    "report",
    [
        headlines.dashboard_selected_period,
        headlines.dashboard_full_history,
        headlines.year_over_year,
        leaders.customer_concentration,
        customers.customer_revenue_ranking,
        returns.returns_matched_to_sales,
        outlook.demand_outlook,
        outlook.forecast_risks_top10,
        forecast_history_replay,
        margin_alert_replay,
        load_audit_history,
    ],
)
def test_no_cross_joins_forced_broadcasts_python_udfs_or_global_windows(
    spark, sample, configure, report
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(report(spark, sample))
    assert not re.search("Cartesian|Broadcast|Python", plan)
    assert not re.search(r"(Sort|Window) .*\n.*Exchange SinglePartition", plan)


def test_filters_are_pushed_down_to_parquet_scans(spark, sample):
    revenue_df = headlines.daily_revenue(spark, sample, year=2023)
    assert "GreaterThanOrEqual(date_id,2023-01-01)" in get_pushed_filters(revenue_df)
    assert (
        "struct<date_id:date,revenue:decimal(12,2),is_return:boolean>"
        in get_executed_plan(revenue_df)
    )
    assert "GreaterThanOrEqual(date_id," in get_pushed_filters(
        margin_alert_messages(spark, sample)
    )
    assert "EqualTo(forecast_run_id," in get_pushed_filters(
        outlook.forecast_risks_top10(spark, sample)
    )
    assert "GreaterThan(price,0.00)" in get_pushed_filters(
        clean_invoice_lines(spark, sample)
    )
    outcome_filters = get_pushed_filters(demand_alert_outcomes(spark, sample))
    assert (
        "GreaterThanOrEqual(date_id," in outcome_filters
        and "LessThanOrEqual(date_id," in outcome_filters
    )


def test_full_history_dashboard_scans_fact_table_twice(spark, sample):
    with recorded_steps(spark) as steps:
        headlines.dashboard_full_history(spark, sample).collect()
    assert sum(step.scans("is_return") for step in steps) == 2


def test_top_n_applies_partial_limit_before_shuffle(spark, sample):
    plan = get_executed_plan(leaders.top_customers(spark, sample))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_forecast_shuffles_weekly_aggregates_once(spark, sample):
    assert (
        get_executed_plan(forecast_products(load_weekly_history(spark, sample))).count(
            "Exchange"
        )
        == 1
    )


def test_existing_row_keys_are_not_broadcast(spark, sample):
    facts_df = build_new_facts(
        Warehouse(spark, sample),
        with_row_keys(clean_source_lines(read_exported_source(spark, sample))),
        days=[],
    )
    assert re.search(
        r"SortMergeJoin \[source_row_key.* LeftAnti", get_executed_plan(facts_df)
    )


@pytest.fixture
def large_dimensions(configure):
    """Disable auto-broadcast and lower the skew thresholds so sample partitions can be split."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_restatement_uses_skew_join_on_product(spark, sample, large_dimensions):
    warehouse = Warehouse(spark, sample)
    skewed_stock_code = expr("if(sales_id % 3 = 0, 'HOT', stock_code)")
    skewed_df = (
        warehouse.facts().repartition(8).withColumn("stock_code", skewed_stock_code)
    )
    facts_df = restate_facts(skewed_df, warehouse.read(DIM_PRODUCT))
    facts_df.collect()
    assert "SortMergeJoin(skew=true) [stock_code" in get_executed_plan(facts_df)


def test_fact_load_uses_skew_joins_on_product_and_country(
    spark, sample, large_dimensions
):
    skewed_stock_code = expr("if(row_no % 3 = 0, 'HOT', stock_code)")
    lines_df = with_row_keys(
        clean_source_lines(
            read_exported_source(spark, sample).withColumn(
                "stock_code", skewed_stock_code
            )
        )
    )
    facts_df = build_new_facts(Warehouse(spark, sample), lines_df, days=[])
    facts_df.collect()
    skew_join_keys = re.findall(
        r"SortMergeJoin\(skew=true\) \[(\w+)#", get_executed_plan(facts_df)
    )
    assert sorted(skew_join_keys) == ["country", "stock_code"]
