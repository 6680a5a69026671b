"""DuckDB SQL equivalents of the forecast queries, each named after the corresponding query."""

from tillhouse.plans.sql_parts import (
    CURRENT_WEEK,
    LATEST_SALES_DATE,
    WEEKLY_CTE,
    nearest,
    pence,
    scaled_to_decimal,
)

WEEKLY_SKU_REVENUE = f"""
WITH {WEEKLY_CTE}
SELECT stock_code, week_start, description, {CURRENT_WEEK} AS current_week, revenue
FROM weekly JOIN dim_product USING (stock_code)
"""

WEEKLY_SERIES_DENSE = f"""
WITH {WEEKLY_CTE}
SELECT stock_code, week_start, week_no::INT AS week_no, revenue,
    if(week_no > 3, four_weeks * 0.25, NULL) AS four_week_avg,
    week_no > 3 AND four_weeks > 0 AS is_active
FROM series
"""

_CHANGE_PCT = nearest(
    f"1000 * {pence('40 * next_week - 10 * four_weeks')}", pence("four_weeks")
)

FORECAST_PUBLISH = f"""
WITH {WEEKLY_CTE},
fitted AS (
    SELECT *,
        (stddev_samp(revenue - predicted) OVER (PARTITION BY stock_code))::DECIMAL(28, 9) AS s,
        greatest(0, 1 - s / greatest(next_week, 1)) AS confidence
    FROM active_series QUALIFY week_no = weeks)
SELECT stock_code, {CURRENT_WEEK} + 7 AS forecast_week, round(next_week, 2) AS forecast_revenue,
    round(greatest(next_week - 1.96 * s, 0), 2) AS lower_revenue,
    round(next_week + 1.96 * s, 2) AS upper_revenue,
    round(four_weeks * 0.25, 2) AS prior_four_week_avg, {scaled_to_decimal(_CHANGE_PCT, 2)} AS expected_change_pct,
    confidence::DECIMAL(5, 4) AS confidence_score,
    if(next_week <= 0.2 * four_weeks AND s <= 0.4 * greatest(next_week, 1), 'high', 'normal')
        AS risk_level
FROM fitted
"""

FORECAST_RUN_HEADER = f"""
WITH {WEEKLY_CTE},
taken AS (SELECT forecast_run_id FROM forecast_run UNION SELECT forecast_run_id FROM forecast_sales)
SELECT (SELECT coalesce(max(forecast_run_id), 0) + 1 FROM taken) AS forecast_run_id,
    'recency_weighted_4_week_baseline' AS model_name, week_start AS training_end_week,
    {CURRENT_WEEK} + 7 AS forecast_week,
    100 * sum(abs(revenue - predicted)) / nullif(sum(abs(revenue)), 0) AS backtest_wape,
    count(*) AS sku_count, 'completed' AS status
FROM active_series WHERE week_no = weeks GROUP BY week_start
"""

FORECAST_RESIDUALS = f"""
WITH {WEEKLY_CTE}
SELECT stock_code, week_start, revenue AS actual, predicted, revenue - predicted AS residual,
    week_no = weeks AS is_holdout
FROM active_series WHERE week_no >= 5
"""

ROLLING_BACKTEST = f"""
WITH {WEEKLY_CTE}
SELECT week_start, count(*) FILTER (four_weeks > 0) AS sku_count,
    sum(if(four_weeks > 0, abs(revenue), 0)) AS absolute_actual,
    sum(if(four_weeks > 0, abs(revenue - predicted), 0)) AS absolute_error,
    100 * absolute_error / nullif(absolute_actual, 0) AS wape_pct
FROM series WHERE week_no >= 8 GROUP BY week_start
"""

FORECAST_HISTORY_REPLAY = f"""
WITH {WEEKLY_CTE},
replayed AS (
    SELECT week_start, four_weeks * 0.25 AS m, next_week AS f,
        (stddev_samp(revenue - predicted) OVER timeline)::DECIMAL(28, 9) AS s,
        lead(revenue, 2) OVER timeline AS actual,
        m > 0 AND f <= 0.8 * m AND s <= 0.4 * greatest(f, 1) AS is_risk
    FROM series WINDOW timeline AS (PARTITION BY stock_code ORDER BY week_no)
    QUALIFY week_no BETWEEN 8 AND weeks - 2)
SELECT week_start AS training_end_week, count(*) FILTER (m > 0) AS sku_count,
    count(*) FILTER (m > 0 AND actual >= 0 AND abs(actual - f) <= 1.96 * s) AS covered_skus,
    count(*) FILTER (is_risk) AS high_risk_skus,
    count(*) FILTER (is_risk AND actual <= 0.8 * m) AS confirmed_risks
FROM replayed GROUP BY week_start
"""

FORECAST_RUN_COMPARISON = """
WITH runs AS (
    SELECT forecast_run_id,
        row_number() OVER (ORDER BY created_at DESC, forecast_run_id DESC) AS age
    FROM forecast_run WHERE status = 'completed'),
aged AS (SELECT * FROM forecast_sales JOIN runs USING (forecast_run_id))
SELECT stock_code, p.forecast_revenue AS previous_revenue, c.forecast_revenue AS current_revenue,
    100 * (current_revenue - previous_revenue) / nullif(abs(previous_revenue), 0) AS revision_pct,
    CASE WHEN p.age IS NULL THEN 'new' WHEN c.age IS NULL THEN 'dropped'
        WHEN c.risk_level = 'high' AND p.risk_level != 'high' THEN 'risk_raised'
        WHEN c.risk_level != 'high' AND p.risk_level = 'high' THEN 'risk_cleared'
        ELSE 'same_risk' END AS movement
FROM (SELECT * FROM aged WHERE age = 2) p FULL JOIN (SELECT * FROM aged WHERE age = 1) c
    USING (stock_code)
"""

STORED_FORECAST_ACCURACY = f"""
WITH scored AS (
    SELECT forecast_run_id, run.forecast_week, forecast_revenue, lower_revenue, upper_revenue,
        (SELECT coalesce(sum(revenue), 0) FROM fact_sales f
            WHERE f.stock_code = predicted.stock_code AND NOT is_return
                AND date_id BETWEEN run.forecast_week AND run.forecast_week + 6) AS actual
    FROM forecast_run run JOIN forecast_sales predicted USING (forecast_run_id)
    WHERE status = 'completed' AND run.forecast_week <= {LATEST_SALES_DATE} - 7)
SELECT forecast_run_id, forecast_week, count(*) AS scored_skus,
    sum(forecast_revenue) AS forecast_total, sum(actual) AS actual_total,
    100 * sum(abs(actual - forecast_revenue)) / nullif(sum(abs(actual)), 0) AS wape_pct,
    100 * avg((actual BETWEEN lower_revenue AND upper_revenue)::INT) AS coverage_pct
FROM scored GROUP BY ALL
"""
