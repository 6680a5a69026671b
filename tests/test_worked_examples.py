"""Small test cases that check hand-calculated results and exact column types."""

from datetime import date

from tests.support.compare import collect_tuples
from tests.support.tables import (
    day,
    make_fact,
    expected_row_key,
    line,
    product,
    make_weekly_facts,
)
from tillhouse import Warehouse
from tillhouse.functions.money import MONEY
from tillhouse.plans.alerts.hindsight import margin_alert_replay, margin_threshold_sweep
from tillhouse.plans.dashboard.countries import country_calendar_rollup
from tillhouse.plans.dashboard.customers import customer_cohort_retention
from tillhouse.plans.forecast.publish import publish_forecast
from tillhouse.plans.forecast.saved import stored_forecast_accuracy
from tillhouse.plans.upkeep.reconciliation import source_warehouse_reconciliation
from tillhouse.sources.schemas import (
    DIM_PRODUCT,
    FACT_SALES,
    FORECAST_RUN,
    FORECAST_SALES,
)


def get_column_types(df) -> list[str]:
    return [dtype for _, dtype in df.dtypes]


def test_customer_cohort_retention(spark, folder_of):
    purchases = [("a", 0), ("a", 30), ("a", 60), ("b", 3), ("c", 31), ("GUEST", 0)]
    facts = [
        make_fact(offset, customer_id=customer_id) for customer_id, offset in purchases
    ]
    facts.append(make_fact(40, customer_id="b", is_return=True))
    cohorts_df = customer_cohort_retention(spark, folder_of(fact_sales=facts))
    assert get_column_types(cohorts_df) == [
        "date",
        "int",
        "bigint",
        "bigint",
        MONEY,
        "double",
    ]
    assert collect_tuples(cohorts_df) == [
        (date(2024, 1, 1), 0, 2, 2, 30, 100),
        (date(2024, 1, 1), 2, 2, 1, 10, 50),
        (date(2024, 2, 1), 0, 1, 1, 10, 100),
    ]


def test_country_rollup_counts_order_spanning_two_months_once_per_quarter(
    spark, folder_of
):
    saturday_sale = make_fact(5, 10, 4)
    february_sale = make_fact(31, 20, 5)
    return_fact = make_fact(
        31, -5, -1, invoice_no="C1", customer_id="8", is_return=True
    )
    facts = [
        saturday_sale,
        february_sale,
        return_fact,
        make_fact(None),
        make_fact(0, 7, None, location_id=None),
    ]
    folder = folder_of(fact_sales=facts, dim_location=[{"country": "Norland"}])
    rollup_df = country_calendar_rollup(spark, folder)
    assert get_column_types(rollup_df) == ["string"] * 2 + [MONEY] * 4 + ["bigint"] * 2
    assert collect_tuples(rollup_df.where("country = 'Norland' OR period = 'all'")) == [
        ("Norland", "2024", 25, 8, 30, 10, 1, 2),
        ("Norland", "2024-01", 10, 4, 10, 10, 1, 1),
        ("Norland", "2024-02", 15, 4, 20, 0, 1, 2),
        ("Norland", "2024-Q1", 25, 8, 30, 10, 1, 2),
        ("Norland", "all", 25, 8, 30, 10, 1, 2),
        ("Unspecified", "all", 7, 0, 7, 0, 1, 1),
    ]


def test_margin_replay_alerts_on_each_trading_day_with_sales_in_both_windows(
    spark, folder_of
):
    other_sales = [make_fact(offset, stock_code="PAN") for offset in (6, 10, 13, 14)]
    facts = [make_fact(0, 100, 50), make_fact(7, 200, 40), *other_sales]
    alerts_df = margin_alert_replay(
        spark, folder_of(fact_sales=facts, dim_product=[product()])
    )
    assert get_column_types(alerts_df) == [
        "date",
        "int",
        "string",
        MONEY,
        MONEY,
        "double",
    ]
    assert collect_tuples(alerts_df) == [
        (day(offset), 1, "MUG", 100, 200, 30) for offset in (7, 10, 13)
    ]


def test_margin_sweep_counts_drops_per_threshold_and_caps_weekly_alerts_at_five(
    spark, folder_of
):
    # Six margins fall by 20 points in the second week. One falls by 5 more in the third.
    facts = [
        make_fact(offset, 100, profit, stock_code=code)
        for code in "ABCDEF"
        for offset, profit in ((0, 50), (7, 30))
    ]
    facts.append(make_fact(14, 100, 25, stock_code="A"))
    folder = folder_of(
        fact_sales=facts, dim_product=[product(code) for code in "ABCDEF"]
    )
    assert collect_tuples(margin_threshold_sweep(spark, folder)) == [
        (1, 7, 7, 6, 2, 6),
        *((threshold, 7, 6, 6, 1, 5) for threshold in (5, 10, 15)),
        *((threshold, 7, 0, 0, 0, 0) for threshold in (20, 30)),
    ]


def test_source_warehouse_reconciliation(spark, folder_of):
    source_lines = [line(0), line(0), line(2), line(2, price=0)]
    facts = [
        make_fact(0, source_row_key=expected_row_key(line(0))),
        make_fact(1, 3),
        make_fact(9),
    ]
    facts.append(make_fact(None, source_row_key=expected_row_key(line(2))))
    daily_df = source_warehouse_reconciliation(
        spark, folder_of(invoice_lines=source_lines, fact_sales=facts)
    )
    assert get_column_types(daily_df) == ["date", *["bigint"] * 4, MONEY]
    assert collect_tuples(daily_df) == [
        (day(0), 2, 1, 1, 0, 10),
        (day(1), 0, 1, 0, 1, -3),
        (day(2), 1, 0, 0, 0, 10),
    ]


def test_forecast_creates_empty_tables_when_history_is_insufficient(
    spark, warehouse_of, tmp_path
):
    source = warehouse_of(
        fact_sales=make_weekly_facts("MUG", [9] * 7), dim_product=[product()]
    )
    warehouse = Warehouse(spark, str(tmp_path / "young"))
    for spec in (FACT_SALES, DIM_PRODUCT):
        warehouse.table(spec).replace(source.read(spec))
    publish_forecast(warehouse)
    assert (
        warehouse.read(FORECAST_RUN).isEmpty()
        and warehouse.read(FORECAST_SALES).isEmpty()
    )
    assert stored_forecast_accuracy(spark, warehouse.root).isEmpty()
