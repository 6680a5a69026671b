"""DuckDB reference SQL for the nightly pipeline summary."""

from tillhouse.plans.forecast.sql import FORECAST_PUBLISH
from tillhouse.plans.sql_parts import (
    COSTS_CTE,
    CURRENT_WEEK,
    KEYED_LINES_CTE,
    LATEST_RUN_CTE,
    WATERMARK,
    PRICED_CTE,
    LATEST_SALES_DATE,
    TOP_MARGIN_DROPS_CTE,
    WEEKLY_CTE,
)

# The inner query shadows `fact_sales` and `dim_product` with their post-load state.
SCHEDULED_DAILY_RUN = f"""
WITH {KEYED_LINES_CTE}, {COSTS_CTE}, {PRICED_CTE},
admitted AS (SELECT * FROM keyed WHERE NOT EXISTS (SELECT * FROM priced WHERE gaps > 0)),
appended AS (
    SELECT stock_code, date_id, is_return, revenue, revenue - unit_cost * quantity AS profit
    FROM admitted JOIN costs USING (stock_code)
    WHERE coalesce(date_id > {WATERMARK}, true)
        AND source_row_key NOT IN (SELECT source_row_key FROM fact_sales)),
facts_after AS (
    SELECT stock_code, date_id, is_return, revenue, profit FROM fact_sales
    UNION ALL SELECT * FROM appended),
products_after AS (
    SELECT stock_code, '' AS description FROM dim_product
    UNION SELECT stock_code, '' FROM admitted)
SELECT * FROM (
    WITH fact_sales AS (SELECT * FROM facts_after), dim_product AS (SELECT * FROM products_after),
    published AS ({FORECAST_PUBLISH}), {LATEST_RUN_CTE},
    risks AS (
        SELECT stock_code, forecast_week AS period_end, 'forecast_demand_drop' AS alert_type
        FROM (
            SELECT * FROM published UNION ALL BY NAME
            SELECT * FROM latest_rows WHERE NOT EXISTS (SELECT * FROM published))
        JOIN dim_product USING (stock_code) WHERE risk_level = 'high'
        ORDER BY expected_change_pct NULLS LAST, stock_code LIMIT 5),
    {WEEKLY_CTE}, {TOP_MARGIN_DROPS_CTE},
    raised AS (
        SELECT * FROM (
            SELECT * FROM risks
            UNION ALL SELECT stock_code, period_end, 'margin_drop' FROM top_drops)
        ANTI JOIN alert_log USING (alert_type, stock_code, period_end))
    SELECT (SELECT count(*) FROM appended) AS inserted_rows, {LATEST_SALES_DATE} AS latest_date,
        {CURRENT_WEEK} + 7 AS forecast_week,
        (SELECT max(week_start) FROM weekly) AS training_end_week,
        count(*) AS sku_count, coalesce(sum(next_week), 0) AS forecast_revenue,
        (SELECT count(*) FROM raised WHERE alert_type = 'margin_drop')::INT AS new_margin_alerts,
        (SELECT count(*) FROM raised WHERE alert_type != 'margin_drop')::INT AS new_demand_alerts
    FROM active_series WHERE week_no = weeks)
"""
