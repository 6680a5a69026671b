import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import day, noon
from tillhouse.plans.dashboard import headlines, leaders


def get_year(row: dict) -> str:
    return str(row.get("period") or row.get("year") or row["date_id"].year)


@pytest.mark.parametrize(
    "report",
    [
        headlines.dashboard_selected_period,
        headlines.year_over_year,
        headlines.daily_revenue,
        leaders.top_products,
        leaders.top_customers,
        leaders.customer_concentration,
        leaders.recent_alerts,
    ],
)
def test_year_filter_returns_matching_subset_of_full_report(spark, awkward, report):
    expected = [
        row for row in collect_rows(report(spark, awkward)) if get_year(row) == "2023"
    ]
    assert expected
    assert_same_rows(collect_rows(report(spark, awkward, year=2023)), expected)


def test_alerts_can_be_filtered_by_period_end_year(spark, folder_of):
    folder = folder_of(alert_log=[{"triggered_at": noon(0), "period_end": day(-1)}])
    assert leaders.recent_alerts(spark, folder, year=2023).isEmpty()
    assert (
        leaders.recent_alerts(spark, folder, year=2023, year_of="period_end").count()
        == 1
    )
