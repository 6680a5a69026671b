import re

import pytest

from tests.support.compare import collect_tuples
from tests.support.tables import HEADER, day, line, write_csv, write_table
from tillhouse import Warehouse, cli
from tillhouse.plans.dashboard.headlines import daily_revenue
from tillhouse.plans.load.mark import read_mark
from tillhouse.plans.upkeep.summary import MONTHLY_SUMMARY
from tillhouse.sources.schemas import ALERT_LOG, INVOICE_LINES


@pytest.fixture
def warehouse(spark, tmp_path, monkeypatch) -> Warehouse:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.delenv(cli.WEBHOOK_ENV_VAR, raising=False)
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_end_to_end_from_csv_to_forecast_alert_and_report(
    spark, warehouse, tmp_path, capsys
):
    prices = [10] * 9 + [6]
    rows = [
        f"{n},MUG,Mug,10,{day(7 * n)} 09:00:00,{p},7,Norland"
        for n, p in enumerate(prices)
    ]
    source = write_csv(tmp_path / "sales.csv", [HEADER, *rows])
    root = warehouse.root

    assert cli.main(["setup", root]) == 0
    assert cli.main(["load", root, source, "--chunk-days", "30"]) == 0
    assert read_mark(warehouse) == day(29)
    assert cli.main(["nightly", root, source]) == 0
    assert collect_tuples(warehouse.read(ALERT_LOG), "alert_type") == [("margin_drop",)]
    assert cli.main(["upkeep", root, "merge-summary"]) == 0
    assert warehouse.read(MONTHLY_SUMMARY).count() == 3

    capsys.readouterr()
    cli.main(["report", root, "demand_outlook"])
    assert "100.00" in capsys.readouterr().out
    cli.main(
        [
            "sql",
            root,
            "SELECT message FROM alert_outbox JOIN dim_product USING (stock_code)",
        ]
    )
    assert "Product MUG (Mug) margin dropped" in capsys.readouterr().out
    output = str(tmp_path / "trend")
    cli.main(["report", root, "daily_revenue", "--year", "2024", "--output", output])
    assert spark.read.parquet(output).count() == 10


def test_failed_quality_check_returns_nonzero_exit_code(warehouse, tmp_path):
    source = write_table(
        tmp_path / "bad.parquet", INVOICE_LINES.columns, [line(invoice_no=None)]
    )
    assert cli.main(["check", warehouse.root, source]) == 1
    assert cli.main(["load", warehouse.root, source]) == 1


def test_stream_processes_available_files_and_stops(spark, warehouse, tmp_path):
    write_table(
        tmp_path / "inbox" / "a.parquet", INVOICE_LINES.columns, [line(), line()]
    )
    assert (
        cli.main(["stream", warehouse.root, str(tmp_path / "inbox"), "daily-kpis"]) == 0
    )
    output = str(tmp_path / "days")
    assert cli.main(["live", warehouse.root, "daily-kpis", "--output", output]) == 0
    assert collect_tuples(
        spark.read.parquet(output), "net_revenue", "total_orders"
    ) == [(20, 1)]


def test_corrected_or_resent_delivery_is_loaded_once(warehouse, tmp_path):
    # The delivery with a missing invoice number is synthetic.
    first, second = (
        f"{invoice},MUG,Mug,1,1/2/2024 9:00,5,7,Norland" for invoice in "12"
    )
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / "a.csv", [HEADER, first, first])
    write_csv(landing_dir / "b.csv", [HEADER, second, second[1:]])
    cli.main(["load-csv", warehouse.root, str(landing_dir)])
    assert collect_tuples(warehouse.facts(), "invoice_no") == [("1",), ("1",)]

    write_csv(landing_dir / "both mended.csv", [HEADER, first, first, second])
    cli.main(["load-csv", warehouse.root, str(landing_dir)])
    assert collect_tuples(warehouse.facts(), "invoice_no") == [("1",), ("1",), ("2",)]


def test_year_filter_is_rejected_for_unsupported_report(warehouse):
    with pytest.raises(SystemExit, match="cannot be limited"):
        cli.main(["report", warehouse.root, "demand_outlook", "--year", "2024"])


def test_report_output_is_sorted_by_key(warehouse, sample, capsys):
    cli.main(["report", sample, "daily_revenue"])
    displayed_dates = re.findall(r"\d{4}-\d\d-\d\d", capsys.readouterr().out)
    expected_dates = collect_tuples(daily_revenue(warehouse.spark, sample), "date_id")
    assert displayed_dates == [
        str(date_id) for (date_id,) in expected_dates[: cli.MAX_DISPLAY_ROWS]
    ]
