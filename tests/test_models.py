from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, when

from tests.support.awkward import LAST_DAY, make_edge_case_tables
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_tuples,
)
from tests.support.tables import day, make_fact, product, make_weekly_facts
from tillhouse import Warehouse
from tillhouse.functions.dates import day_literal, get_week_start
from tillhouse.plans.forecast.sql import WEEKLY_SERIES_DENSE
from tillhouse.plans.models import sql
from tillhouse.plans.models.demand_model import (
    evaluate_demand_model,
    feature_based_forecast,
)
from tillhouse.plans.models.repeat_purchase import (
    evaluate_repeat_purchase_model,
    repeat_purchase_model,
    repeat_purchase_outlook,
)
from tillhouse.plans.models.scores import HOLDOUT_SCORE
from tillhouse.plans.models.seasonal import (
    evaluate_seasonal_model,
    seasonal_forecast,
    seasonal_outlook,
)
from tillhouse.plans.models.weights import forecast_weights_fit
from tillhouse.sources.schemas import FACT_SALES


def assert_least_squares_weights(spark, folder):
    weekly_pdf = pd.DataFrame(run_sql(folder, WEEKLY_SERIES_DENSE))
    series = weekly_pdf.pivot(
        index="stock_code", columns="week_no", values="revenue"
    ).to_numpy(float)
    examples = np.lib.stride_tricks.sliding_window_view(series, 5, axis=1).reshape(
        -1, 5
    )
    lag_features = examples[:, 3::-1]
    actual = examples[:, 4]

    def rmse(weights):
        return float(np.sqrt(np.mean((actual - lag_features @ weights) ** 2)))

    weights = np.linalg.lstsq(lag_features, actual, rcond=None)[0]
    scores = {"fitted_rmse": rmse(weights), "baseline_rmse": rmse([0.4, 0.3, 0.2, 0.1])}
    expected = [
        {"weeks_back": lag, "weight": weight, "example_count": len(actual), **scores}
        for lag, weight in enumerate(weights, start=1)
    ]
    assert_same_rows(collect_rows(forecast_weights_fit(spark, folder)), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_fitted_weights_match_ordinary_least_squares(spark, request, tables):
    assert_least_squares_weights(spark, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "revenues", [[7] * 9, [1, 2, 3, 4, 5, 6, 7], [3, 1, 4, 1, 5], [0] * 6]
)
def test_rank_deficient_fit_returns_minimum_norm_weights(spark, folder_of, revenues):
    folder = folder_of(
        fact_sales=make_weekly_facts("MUG", revenues), dim_product=[product()]
    )
    assert_least_squares_weights(spark, folder)


def test_fit_returns_no_weights_with_only_four_weeks_of_history(spark, folder_of):
    folder = folder_of(
        fact_sales=make_weekly_facts("MUG", [1, 2, 3, 4]), dim_product=[product()]
    )
    assert forecast_weights_fit(spark, folder).isEmpty()


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    "query, statement, fitted, highest",
    [
        (seasonal_forecast, sql.SEASONAL_HOLDOUT_ROWS, "forecast", 1e6),
        (feature_based_forecast, sql.DEMAND_MODEL_HOLDOUT_ROWS, "forecast", 1e6),
        (repeat_purchase_model, sql.REPEAT_PURCHASE_OUTCOMES, "score", 1),
    ],
    ids=["seasonal", "demand", "repeat_purchase"],
)
def test_models_score_expected_rows(
    spark, request, tables, query, statement, fitted, highest
):
    folder = request.getfixturevalue(tables)
    rows = collect_rows(query(spark, folder))
    assert all(0 <= row.pop(fitted) <= highest for row in rows)
    assert_same_rows(rows, run_sql(folder, statement))


def test_demand_model_trains_on_all_pre_holdout_weeks_and_converges(spark, sample):
    original_fit = LinearRegression.fit
    train_sizes = set()
    coefficients = []

    def spy_fit(estimator, train_df):
        train_sizes.add(train_df.count())
        coefficients.append(
            (model := original_fit(estimator, train_df)).coefficients.toArray()
        )
        return model

    with patch.object(LinearRegression, "fit", spy_fit):
        feature_based_forecast(spark, sample)
    weeks = run_sql(sample, WEEKLY_SERIES_DENSE)
    cutoff_week = max(week["week_no"] for week in weeks) - 8
    assert train_sizes == {
        sum(week["is_active"] and week["week_no"] < cutoff_week for week in weeks)
    }
    assert coefficients[-1] == pytest.approx(coefficients[-2], abs=0.005)


def test_constant_revenue_produces_constant_forecast(spark, folder_of):
    folder = folder_of(
        fact_sales=make_weekly_facts("MUG", [100] * 70), dim_product=[product()]
    )
    for query in (seasonal_forecast, feature_based_forecast):
        assert set(collect_tuples(query(spark, folder), "forecast")) == {(100.0,)}


@pytest.mark.parametrize("evaluate", [evaluate_seasonal_model, evaluate_demand_model])
def test_models_beat_baseline_on_holdout_and_record_wape(spark, large_sample, evaluate):
    warehouse = Warehouse.trial(spark, large_sample)
    rows = collect_rows(evaluate(warehouse).select("actual", "baseline", "forecast"))
    holdout_pdf = pd.DataFrame(rows, dtype=float)
    wape = (
        holdout_pdf.sub(holdout_pdf["actual"], axis=0).abs().sum()
        / holdout_pdf["actual"].abs().sum()
    )
    assert wape["forecast"] < wape["baseline"]
    recorded_score = warehouse.read(HOLDOUT_SCORE).first()
    assert recorded_score.model_wape_pct == pytest.approx(100 * wape["forecast"])
    assert recorded_score.baseline_wape_pct == pytest.approx(100 * wape["baseline"])


@pytest.mark.parametrize(
    "evaluate, held_out_weeks, unaffected_weeks",
    [(evaluate_seasonal_model, 13, 13), (evaluate_demand_model, 8, 1)],
)
def test_holdout_revenue_does_not_leak(
    spark, sample, evaluate, held_out_weeks, unaffected_weeks
):
    control = Warehouse.trial(spark, sample)
    inflated = Warehouse.trial(spark, sample)
    holdout_start = get_week_start(control.latest_day()) - timedelta(
        weeks=held_out_weeks
    )
    factor = when(col("date_id") >= day_literal(holdout_start), 9).otherwise(1)
    facts_df = control.facts().withColumn("revenue", col("revenue") * factor)
    inflated.table(FACT_SALES).replace(facts_df)

    is_unaffected = col("week_start") < day_literal(
        holdout_start + timedelta(weeks=unaffected_weeks)
    )
    before, after = (
        collect_tuples(
            evaluate(warehouse).where(is_unaffected),
            "stock_code",
            "week_start",
            "forecast",
        )
        for warehouse in (control, inflated)
    )
    assert before and before == after


def test_repeat_purchase_model_meets_auc_threshold_and_is_saved(
    spark, large_sample, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), base=Warehouse(spark, large_sample))
    scored_pdf = pd.DataFrame(collect_rows(evaluate_repeat_purchase_model(warehouse)))
    positive_scores, negative_scores = (
        scored_pdf.score[scored_pdf.ordered_again == label] for label in (True, False)
    )
    concordance = (
        np.sign(np.subtract.outer(positive_scores.values, negative_scores.values)) + 1
    ) / 2
    assert concordance.mean() >= 0.8
    (model_path,) = (tmp_path / "models" / "repeat_purchase").iterdir()
    assert LogisticRegressionModel.load(str(model_path)).numFeatures == 5


def test_future_orders_do_not_leak_into_repeat_purchase_scores(spark, sample):
    control = Warehouse.trial(spark, sample)
    anonymized = Warehouse.trial(spark, sample)
    is_after_cutoff = col("date_id") > day_literal(
        control.latest_day() - timedelta(days=90)
    )
    masked_customer_id = when(is_after_cutoff, "GUEST").otherwise(col("customer_id"))
    anonymized.table(FACT_SALES).replace(
        control.facts().withColumn("customer_id", masked_customer_id)
    )
    before, after = (
        collect_tuples(
            evaluate_repeat_purchase_model(warehouse), "customer_id", "score"
        )
        for warehouse in (control, anonymized)
    )
    assert before == after


@pytest.mark.parametrize(
    "outlook, backtest, days_back",
    [
        (seasonal_outlook, seasonal_forecast, 91),
        (repeat_purchase_outlook, repeat_purchase_model, 90),
    ],
)
def test_outlook_as_of_cutoff_matches_backtest(
    spark, folder_of, outlook, backtest, days_back
):
    tables = make_edge_case_tables()
    cutoff_day = LAST_DAY - days_back
    facts = [*tables["fact_sales"], make_fact(cutoff_day)]
    products = tables["dim_product"]
    historical_facts = [
        row for row in facts if row["date_id"] and row["date_id"] <= day(cutoff_day)
    ]
    outlook_df = outlook(
        spark, folder_of(fact_sales=historical_facts, dim_product=products)
    )
    backtest_df = backtest(spark, folder_of(fact_sales=facts, dim_product=products))
    assert not outlook_df.isEmpty()
    assert_same_rows(
        collect_rows(outlook_df), collect_rows(backtest_df.select(outlook_df.columns))
    )
