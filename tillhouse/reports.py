"""Registry of the named reports and SQL-queryable tables exposed by the CLI."""

from tillhouse.plans.alerts import demand, dispatch, hindsight, margins, wording
from tillhouse.plans.dashboard import (
    countries,
    coverage,
    customers,
    estimates,
    families,
    headlines,
    leaders,
    outlook,
    returns,
)
from tillhouse.plans.forecast import backtests, history, saved
from tillhouse.plans.intake import cleaning, costs, landing, profile, quality, workbooks
from tillhouse.plans.load import audit, trials
from tillhouse.plans.models import (
    intermittent,
    price_response,
    repeat_purchase,
    scores,
    seasonal,
    selection,
    weights,
)
from tillhouse.plans.upkeep import integrity, reconciliation, repair, summary
from tillhouse.sources.schemas import WAREHOUSE_TABLES
from tillhouse.streaming import loads

TABLES = (
    *WAREHOUSE_TABLES,
    quality.SOURCE_CHECK,
    cleaning.LINE_QUARANTINE,
    landing.DELIVERED_FILES,
    landing.DELIVERED_LINES,
    landing.DELIVERY_CHECK,
    landing.DELIVERY_QUARANTINE,
    landing.RELEASED_LINES,
    workbooks.WORKBOOK_QUARANTINE,
    workbooks.WORKBOOK_REPORT,
    workbooks.WORKBOOK_ROWS,
    loads.LANDED_FILES,
    loads.LANDED_LINES,
    loads.LANDED_QUARANTINE,
    loads.STREAMED_LINE_QUARANTINE,
    repair.LINK_CHECK,
    summary.MONTHLY_SUMMARY,
    estimates.DAILY_SKETCH,
    scores.HOLDOUT_SCORE,
    dispatch.ALERT_OUTBOX,
)

# Maps each report to the sort keys used for display. The queries themselves do not sort.
REPORT_KEYS = {
    headlines.dashboard_selected_period: ["period"],
    headlines.dashboard_full_history: [],
    headlines.year_over_year: ["year"],
    headlines.year_change_labels: ["year", "metric"],
    headlines.daily_revenue: ["date_id"],
    coverage.warehouse_profile: ["period"],
    coverage.data_freshness: [],
    coverage.available_years: ["year"],
    leaders.top_products: ["period", "place"],
    leaders.top_customers: ["period", "place"],
    leaders.customer_concentration: ["period"],
    leaders.recent_alerts: ["period", "place"],
    customers.customer_revenue_ranking: ["place"],
    customers.customer_segments: ["segment"],
    customers.customer_cohort_retention: ["cohort_month", "months_since"],
    countries.country_calendar_rollup: ["country", "period"],
    returns.product_return_rates: ["stock_code"],
    returns.returns_matched_to_sales: ["return_id"],
    families.product_code_families: ["stock_code"],
    estimates.approx_period_counts: ["period"],
    estimates.approx_rolling_active_customers: ["date_id"],
    estimates.approx_top_products: ["year", "stock_code"],
    estimates.approx_order_value_quantiles: ["period", "percentile"],
    outlook.demand_outlook: [],
    outlook.forecast_risks_top10: ["place"],
    outlook.forecast_chart: ["week_start", "kind"],
    history.weekly_sku_revenue: ["stock_code", "week_start"],
    history.weekly_series_dense: ["stock_code", "week_start"],
    backtests.forecast_residuals: ["stock_code", "week_start"],
    backtests.rolling_backtest: ["week_start"],
    backtests.forecast_history_replay: ["training_end_week"],
    saved.forecast_run_comparison: ["stock_code"],
    saved.stored_forecast_accuracy: ["forecast_run_id"],
    intermittent.demand_pattern_classes: ["stock_code"],
    intermittent.intermittent_demand_forecast: ["stock_code"],
    selection.smoothed_forecast_tuning: ["stock_code"],
    selection.forecast_model_selection: ["stock_code"],
    weights.forecast_weights_fit: ["weeks_back"],
    seasonal.seasonal_outlook: ["stock_code", "week_start"],
    price_response.price_response_fit: ["stock_code"],
    repeat_purchase.repeat_purchase_outlook: ["customer_id"],
    margins.margin_alert_messages: ["stock_code"],
    margins.margin_drop_causes: ["stock_code"],
    demand.demand_alert_messages: ["stock_code"],
    wording.alert_written_recommendations: ["stock_code"],
    hindsight.margin_alert_replay: ["period_end", "place"],
    hindsight.margin_threshold_sweep: ["threshold"],
    hindsight.demand_alert_outcomes: ["alert_id"],
    profile.source_profile: ["period"],
    profile.sheet_overlap_report: ["date_id"],
    cleaning.clean_invoice_lines: ["row_no"],
    cleaning.source_row_keys: ["row_no"],
    costs.sku_unit_cost: ["stock_code"],
    costs.approx_sku_unit_cost: ["stock_code"],
    landing.csv_header_check: ["file_name"],
    trials.pending_load_ranges: ["run_no"],
    audit.load_audit_history: ["run_id"],
    integrity.warehouse_integrity_report: ["check_name"],
    reconciliation.source_warehouse_reconciliation: ["date_id"],
}
REPORTS = {report.__name__: report for report in REPORT_KEYS}
