"""Each estimate must stay within its error bound of the exact value."""

from collections import defaultdict

import pytest

from tests.support.compare import collect_rows, run_sql
from tillhouse.plans.dashboard import estimates, sql
from tillhouse.plans.intake import sql as intake_sql
from tillhouse.plans.intake.costs import approx_sku_unit_cost


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_values(rows, key_column: str, value_column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_column]].append(row[value_column])
    return groups


def assert_near_quantile(estimate, values, quantile: float, rank_tolerance: float):
    assert min(values) <= estimate <= max(values)
    assert sum(value < estimate for value in values) <= (
        quantile + rank_tolerance
    ) * len(values)
    assert sum(value > estimate for value in values) <= (
        1 - quantile + rank_tolerance
    ) * len(values)


def assert_approx_counts(estimated, exact, key_column: str, exact_column: str):
    exact_by_key = {row[key_column]: row for row in exact}
    assert sorted(row[key_column] for row in estimated) == sorted(exact_by_key)
    for row in estimated:
        exact_row = exact_by_key[row.pop(key_column)]
        assert row.pop(exact_column) == exact_row[exact_column]
        for name, estimate in row.items():
            assert abs(estimate - exact_row[name]) <= (
                max(0.05 * exact_row[name], 2) if exact_row[name] else 0
            )


def test_period_counts(spark, folder):
    estimated = collect_rows(estimates.approx_period_counts(spark, folder))
    assert_approx_counts(
        estimated, run_sql(folder, sql.EXACT_PERIOD_COUNTS), "period", "line_count"
    )


def test_rolling_customers(spark, folder):
    estimated = collect_rows(estimates.approx_rolling_active_customers(spark, folder))
    exact = run_sql(folder, sql.EXACT_ROLLING_CUSTOMERS)
    assert_approx_counts(estimated, exact, "date_id", "lines_28d")


def test_median_prices_and_unit_costs(spark, folder):
    prices = group_values(
        run_sql(folder, intake_sql.CLEAN_INVOICE_LINES), "stock_code", "price"
    )
    cost_factors = group_values(
        run_sql(folder, intake_sql.SKU_UNIT_COST), "stock_code", "cost_factor"
    )
    estimated = collect_rows(approx_sku_unit_cost(spark, folder))
    assert len(estimated) == len(prices)
    for row in estimated:
        assert row["line_count"] == len(prices[row["stock_code"]])
        assert_near_quantile(row["median_price"], prices[row["stock_code"]], 0.5, 0.01)
        expected_cost = float(row["median_price"]) * cost_factors[row["stock_code"]][0]
        assert float(row["unit_cost"]) == pytest.approx(expected_cost, abs=0.005001)


def test_order_value_quantiles(spark, folder):
    orders = group_values(
        run_sql(folder, sql.EXACT_ORDER_VALUES), "period", "order_value"
    )
    estimated = collect_rows(estimates.approx_order_value_quantiles(spark, folder))
    assert len(estimated) == 3 * len(orders)
    for row in estimated:
        values = orders[row["period"]]
        assert row["order_count"] == len(values)
        assert_near_quantile(row["order_value"], values, row["percentile"] / 100, 0.005)


def assert_frequent_products(estimated, exact):
    estimated_by_key = {(row["year"], row["stock_code"]): row for row in estimated}
    for exact_row in exact:
        row = estimated_by_key.pop((exact_row["year"], exact_row["stock_code"]), None)
        frequency = exact_row["lines"] / exact_row["total_lines"]
        assert frequency >= 0.001 if row else frequency < 0.002
        if row:
            assert row["total_lines"] == exact_row["total_lines"]
            assert (
                abs(row["line_estimate"] - exact_row["lines"])
                <= 0.0005 * exact_row["total_lines"]
            )
    assert not estimated_by_key


def test_frequent_products(spark, folder):
    estimated = collect_rows(estimates.approx_top_products(spark, folder))
    assert_frequent_products(estimated, run_sql(folder, sql.EXACT_PRODUCT_LINES))


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    stock_code_expr = (
        "if(id % 2 = 0, concat('rare', id), string(int(sqrt(pmod(hash(id), 90000)))))"
    )
    facts_df = spark.range(300_000).selectExpr(
        f"{stock_code_expr} AS stock_code",
        "DATE'2024-05-01' AS date_id",
        "false AS is_return",
    )
    facts_df.write.parquet(str(tmp_path / "fact_sales.parquet"))
    estimated = collect_rows(estimates.estimate_frequent_products(facts_df))
    assert len(estimated) > 100
    assert_frequent_products(estimated, run_sql(tmp_path, sql.EXACT_PRODUCT_LINES))
