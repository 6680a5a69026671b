import json
import time
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support.compare import collect_tuples
from tests.support.faults import stopped_at
from tests.support.tables import (
    day,
    make_fact,
    make_forecast_row,
    forecast_run,
    line,
    product,
)
from tillhouse import Warehouse
from tillhouse.plans.alerts.dispatch import ALERT_OUTBOX, dispatch_alerts
from tillhouse.plans.alerts.margins import find_margin_alerts
from tillhouse.plans.alerts.webhook import make_webhook_sender
from tillhouse.plans.alerts.wording import (
    TIMEOUT_CONF_KEY,
    WRITER_CONF_KEY,
    alert_written_recommendations,
)
from tillhouse.plans.nightly import run_nightly
from tillhouse.sources.invoices import source_path
from tillhouse.sources.schemas import (
    ALERT_LOG,
    DIM_PRODUCT,
    ETL_QUALITY_CHECK,
    FACT_SALES,
)

FORECAST_TABLES = {
    "forecast_run": [forecast_run()],
    "forecast_sales": [make_forecast_row("A")],
}
HALVED_MARGIN = (1000, 500, 1000, 250)


def two_weeks(**metrics_by_product) -> dict:
    """Build tables from each product's (prior revenue, prior profit, recent revenue, recent profit)."""
    facts = []
    for code, (
        prior_revenue,
        prior_profit,
        revenue,
        profit,
    ) in metrics_by_product.items():
        facts += [
            make_fact(6, prior_revenue, prior_profit, stock_code=code),
            make_fact(13, revenue, profit, stock_code=code),
        ]
    return {
        "fact_sales": facts,
        "dim_product": [product(code) for code in metrics_by_product],
    }


def test_margin_and_revenue_thresholds_are_exclusive_and_exact(warehouse_of):
    tables = two_weeks(
        over=(1000, 500, 1000, 399.99),
        exactly_ten=(1000, 500, 1000, 400),
        exactly_ten_in_thirds=(300, 130, 300, 100),
        small=(50, 25, 50, 0),
        just_large_enough=(50.01, 25, 50, 0),
        nothing_sold=(1000, 500, 0, -5),
    )
    warehouse = warehouse_of(**tables)
    assert collect_tuples(find_margin_alerts(warehouse), "stock_code") == [
        ("just_large_enough",),
        ("over",),
    ]
    assert find_margin_alerts(warehouse, threshold=9.5).count() == 4


def test_messages_round_half_to_even_and_omit_margin_for_negative_revenue(warehouse_of):
    tables = two_weeks(A=(1000, 502.5, 1000, -0.4), B=(1000, 503.5, -10, 1))
    (first,), (second,) = collect_tuples(
        find_margin_alerts(warehouse_of(**tables)), "message"
    )
    assert first.startswith(
        "Product A (Old A) margin dropped from 50.2% to 0.0% week over week."
    )
    assert "from 50.4% to n/a% week" in second


def test_already_logged_alert_counts_toward_top_five_limit(warehouse_of):
    logged_alert = {
        "alert_type": "margin_drop",
        "stock_code": "B",
        "period_end": day(13),
    }
    prior_week_alert = {**logged_alert, "stock_code": "C", "period_end": day(6)}
    tables = two_weeks(**dict.fromkeys("ABCDEF", HALVED_MARGIN))
    alerts_df = dispatch_alerts(
        warehouse_of(**tables, alert_log=[logged_alert, prior_week_alert])
    )
    assert collect_tuples(alerts_df, "stock_code") == [("A",), ("C",), ("D",), ("E",)]


def test_each_alert_is_delivered_and_logged_once(warehouse_of):
    warehouse = warehouse_of(**two_weeks(A=HALVED_MARGIN), **FORECAST_TABLES)
    sent = []
    for _ in range(2):
        dispatch_alerts(warehouse, send=lambda heading, message: sent.append(heading))
    assert sent == ["Margin alert", "Demand forecast alert"]
    log_df = warehouse.read(ALERT_LOG).dropna()
    expected = [(1, "margin_drop", 25), (2, "forecast_demand_drop", -30)]
    assert collect_tuples(log_df, "alert_id", "alert_type", "metric_value") == expected
    assert collect_tuples(warehouse.read(ALERT_OUTBOX), "message") == collect_tuples(
        log_df, "message"
    )


def test_retries_only_undelivered_alerts(warehouse_of):
    warehouse = warehouse_of(**two_weeks(A=HALVED_MARGIN), **FORECAST_TABLES)

    def fail_on_demand_alerts(heading: str, message: str) -> None:
        if heading.startswith("Demand"):
            raise ConnectionError

    with pytest.raises(ConnectionError):
        dispatch_alerts(warehouse, send=fail_on_demand_alerts)
    assert collect_tuples(dispatch_alerts(warehouse), "alert_type") == [
        ("forecast_demand_drop",)
    ]
    assert (
        warehouse.read(ALERT_OUTBOX).count() == warehouse.read(ALERT_LOG).count() == 2
    )


def test_margin_alerts_do_not_require_forecast_tables(spark, warehouse_of):
    source_warehouse = warehouse_of(**two_weeks(A=HALVED_MARGIN))
    warehouse = Warehouse.trial(spark)
    for spec in (FACT_SALES, DIM_PRODUCT):
        warehouse.table(spec).replace(source_warehouse.read(spec))
    assert collect_tuples(dispatch_alerts(warehouse), "alert_type") == [
        ("margin_drop",)
    ]


@pytest.mark.parametrize("table", FORECAST_TABLES)
def test_margin_alerts_are_dispatched_when_forecast_table_is_corrupt(
    warehouse_of, table
):
    warehouse = warehouse_of(**two_weeks(A=HALVED_MARGIN), **FORECAST_TABLES)
    Path(warehouse.root, f"{table}.parquet").write_text(
        "Damaged on purpose for the test"
    )
    assert collect_tuples(dispatch_alerts(warehouse), "alert_type") == [
        ("margin_drop",)
    ]


def test_margin_and_demand_alert_messages_match_expected_text(warehouse_of):
    high_risk_row = make_forecast_row(
        "A", forecast_revenue=1234.5, expected_change_pct=-30.25
    )
    warehouse = warehouse_of(
        **two_weeks(A=HALVED_MARGIN),
        **FORECAST_TABLES | {"forecast_sales": [high_risk_row]},
    )
    assert dict(
        collect_tuples(dispatch_alerts(warehouse), "alert_type", "message")
    ) == {
        "margin_drop": "Product A (Old A) margin dropped from 50.0% to 25.0% week over week. "
        "Consider reviewing pricing, discounting, or supplier cost for this item.",
        "forecast_demand_drop": "Product A (Old A) is forecast to generate £1,234 next week, a "
        "-30.2% change from its recent four-week average. Model confidence: 80%. Review demand, "
        "stock, and promotion plans.",
    }


def test_writer_timeout_does_not_block_alerts(warehouse_of, configure):
    configure({TIMEOUT_CONF_KEY: "0.2"})
    warehouse = warehouse_of(**two_weeks(A=HALVED_MARGIN))
    alerts_df = dispatch_alerts(warehouse, writer=lambda _: time.sleep(90) or "Late")
    assert alerts_df.first().message.startswith("Product A (Old A) margin dropped")


def test_uses_writer_message_with_template_fallback(spark, folder_of, configure):
    # Stub LLM that returns a canned response.
    def writer(prompt: str) -> str:
        if "Item B" in prompt:
            raise TimeoutError
        return (
            " Check the new discount. "
            if "Item A" in prompt and "25.0%" in prompt
            else ""
        )

    folder = folder_of(**two_weeks(A=HALVED_MARGIN, B=HALVED_MARGIN, C=HALVED_MARGIN))
    columns = ("stock_code", "worded_by", "message")
    template_rows = collect_tuples(
        alert_written_recommendations(spark, folder), *columns
    )
    writer_rows = collect_tuples(
        alert_written_recommendations(spark, folder, writer), *columns
    )
    assert writer_rows == [
        ("A", "model", "Check the new discount."),
        *template_rows[1:],
    ]
    assert {row[1] for row in template_rows} == {"template"}

    configure({WRITER_CONF_KEY: "string:capwords"})
    alerts_df = dispatch_alerts(Warehouse(spark, folder))
    assert all(
        message.startswith("You Advise")
        for (message,) in collect_tuples(alerts_df, "message")
    )


def test_webhook_posts_heading_and_message_as_json():
    # The URL is a placeholder and urlopen is mocked, so no request is sent.
    with patch("urllib.request.urlopen") as urlopen:
        make_webhook_sender("https://chat.example/hook")("Margin alert", "Down by £5")
    request = urlopen.call_args.args[0]
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://chat.example/hook",
    )
    assert json.loads(request.data) == {"text": "*Margin alert*\nDown by £5"}


def test_nightly_run_alerts_despite_forecast_failure_and_rerun_adds_no_duplicates(
    warehouse_of,
):
    tables = two_weeks(A=HALVED_MARGIN)
    history = [make_fact(7 * week - 70, stock_code="A") for week in range(9)]
    warehouse = warehouse_of(
        fact_sales=tables["fact_sales"] + history,
        dim_product=tables["dim_product"],
        invoice_lines=[line(12), line(12)],
    )
    source = source_path(warehouse.root)
    with stopped_at("forecast_sales"):
        run_nightly(warehouse, source)
    assert warehouse.read(ALERT_LOG).count() == 1

    summary = run_nightly(warehouse, source).summary().first()
    assert (summary.inserted_rows, summary.sku_count, summary.new_margin_alerts) == (
        0,
        1,
        0,
    )
    assert (warehouse.facts().count(), warehouse.read(ALERT_LOG).count()) == (13, 1)


def test_nightly_run_logs_failed_check_and_alerts_when_load_is_blocked(warehouse_of):
    source_lines = [line(12), line(12, invoice_no=None, stock_code=None)]
    warehouse = warehouse_of(**two_weeks(A=HALVED_MARGIN), invoice_lines=source_lines)
    result = run_nightly(warehouse, source_path(warehouse.root))
    (failed_check,) = (
        warehouse.read(ETL_QUALITY_CHECK).where("status = 'failed'").collect()
    )
    assert (failed_check.check_name, failed_check.observed_value) == (
        "required_fact_values_present",
        2,
    )
    assert (result.load.record.status, warehouse.facts().count()) == ("failed", 2)
    assert collect_tuples(result.alerts, "alert_type") == [("margin_drop",)]
