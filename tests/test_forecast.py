from random import Random

import numpy as np
import pytest

from tests.support.compare import collect_tuples
from tests.support.faults import stopped_at
from tests.support.tables import (
    day,
    make_fact,
    make_forecast_row,
    forecast_run,
    product,
    make_weekly_facts,
)
from tillhouse import Warehouse
from tillhouse.plans.forecast.publish import publish_forecast
from tillhouse.plans.forecast.saved import load_latest_forecast
from tillhouse.sources.schemas import (
    DIM_PRODUCT,
    FACT_SALES,
    FORECAST_RUN,
    FORECAST_SALES,
)


def shop(**series) -> dict:
    return {
        "fact_sales": [
            row
            for code, revenues in series.items()
            for row in make_weekly_facts(code, revenues)
        ],
        "dim_product": [product(code) for code in series],
    }


def test_known_series_produce_expected_forecasts(warehouse_of):
    tables = shop(
        flat=[100] * 8,
        fading=[0, 0, 0, 0, 100, 0, 0, 0],
        starting=[0, 0, 0, 0, 0, 0, 0, 100],
        retired=[100, 100, 100, 100, 0, 0, 0, 0],
    )
    published = publish_forecast(warehouse_of(**tables))
    columns = (
        "stock_code",
        "forecast_revenue",
        "expected_change_pct",
        "confidence_score",
    )
    assert collect_tuples(published.rows, *columns) == [
        ("fading", 10, -60, 0),
        ("flat", 100, 0, 1),
        ("starting", 40, 60, 0),
    ]
    header = published.header.first()
    assert (header.training_end_week, header.forecast_week) == (day(49), day(63))
    # Final-week revenue is 200; one product is overforecast by 20 and another underforecast by 100.
    assert (header.sku_count, header.backtest_wape) == (3, 60)


def test_random_series_match_numpy_reference_model(warehouse_of):
    rng, series = Random(5), {}
    for index in range(150):
        max_pence, zero_probability = 10 ** rng.randint(1, 9), rng.random()
        series[f"p{index}"] = [
            0 if rng.random() < zero_probability else rng.randint(0, max_pence) / 100
            for _ in range(20)
        ]
    published = publish_forecast(warehouse_of(**shop(**series)))
    rows = {row.stock_code: row for row in published.rows.collect()}
    assert rows.keys() == {
        code for code, revenues in series.items() if any(revenues[-4:])
    }

    for code, row in rows.items():
        *past_forecasts, forecast = np.convolve(
            series[code], [0.4, 0.3, 0.2, 0.1], mode="valid"
        )
        residual_std = np.std(np.subtract(series[code][4:], past_forecasts), ddof=1)
        expected = [
            max(0, forecast - 1.96 * residual_std),
            forecast,
            forecast + 1.96 * residual_std,
        ]
        actual = [row.lower_revenue, row.forecast_revenue, row.upper_revenue]
        assert list(map(float, actual)) == pytest.approx(expected, abs=0.00501)
        confidence = max(0, 1 - residual_std / max(forecast, 1))
        assert float(row.confidence_score) == pytest.approx(confidence, abs=0.0000501)
        assert -60 <= row.expected_change_pct <= 60


def test_exact_20_percent_decline_is_high_risk_when_model_is_confident(warehouse_of):
    steady, volatile = [100] * 40, [0, 200] * 20
    tables = shop(
        exactly=[*steady, 160, 120, 80, 40],
        almost=[*steady, 160, 120, 80, 40.01],
        unsure=[*volatile, 160, 120, 80, 40],
    )
    forecast_df = publish_forecast(warehouse_of(**tables)).rows
    assert collect_tuples(
        forecast_df, "stock_code", "expected_change_pct", "risk_level"
    ) == [
        ("almost", -20, "normal"),
        ("exactly", -20, "high"),
        ("unsure", -20, "normal"),
    ]


def test_seven_complete_weeks_publish_nothing_even_with_sunday_sale_in_week_eight(
    warehouse_of,
):
    tables = shop(mug=[100] * 7)
    tables["fact_sales"].append(make_fact(55, stock_code="mug"))
    warehouse = warehouse_of(**tables)
    assert publish_forecast(warehouse).header.isEmpty()
    assert (
        warehouse.read(FORECAST_RUN).isEmpty()
        and warehouse.read(FORECAST_SALES).isEmpty()
    )


def test_missing_forecast_tables_are_created(spark, warehouse_of):
    source_warehouse = warehouse_of(**shop(mug=[100] * 8))
    warehouse = Warehouse.trial(spark)
    for spec in (FACT_SALES, DIM_PRODUCT):
        warehouse.table(spec).replace(source_warehouse.read(spec))
    assert load_latest_forecast(warehouse).run_id is None
    publish_forecast(warehouse)
    assert load_latest_forecast(warehouse).rows.count() == 1


def test_interrupted_run_is_not_visible_and_its_orphan_rows_are_not_reused(
    warehouse_of,
):
    prior_run_tables = {
        "forecast_run": [forecast_run(4)],
        "forecast_sales": [make_forecast_row(run_id=4)],
    }
    warehouse = warehouse_of(**shop(mug=[100] * 8), **prior_run_tables)
    with stopped_at("forecast_run"):
        publish_forecast(warehouse)
    assert load_latest_forecast(warehouse).run_id == 4

    publish_forecast(warehouse)
    assert collect_tuples(load_latest_forecast(warehouse).rows, "forecast_run_id") == [
        (6,)
    ]
    assert collect_tuples(warehouse.read(FORECAST_RUN), "forecast_run_id") == [
        (4,),
        (6,),
    ]
