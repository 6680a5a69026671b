"""The alert job: deliver and log each alert once per type, product and period.

A check raises at most five alerts of each type, so they are collected to the driver and sent
sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import day_literal
from tillhouse.functions.margins import DROP_THRESHOLD_POINTS
from tillhouse.functions.money import MONEY
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import find_new_rows
from tillhouse.plans.alerts.demand import find_demand_alerts
from tillhouse.plans.alerts.margins import find_margin_alerts
from tillhouse.plans.alerts.webhook import Sender
from tillhouse.plans.alerts.wording import (
    RecommendationWriter,
    get_configured_writer,
    with_recommendations,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import ALERT_LOG, TableSpec, to_ddl
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# The alert types as they are logged, and the message heading for each.
MARGIN_DROP = "margin_drop"
DEMAND_DROP = "forecast_demand_drop"
HEADINGS = {MARGIN_DROP: "Margin alert", DEMAND_DROP: "Demand forecast alert"}

_ALERT_KEY_COLUMNS = {
    "alert_type": "string",
    "stock_code": "string",
    "period_end": "date",
}
_ALERT_COLUMNS = {**_ALERT_KEY_COLUMNS, "metric_value": MONEY, "message": "string"}

ALERT_OUTBOX = TableSpec(
    "alert_outbox",
    {**_ALERT_COLUMNS, "queued_at": "timestamp_ntz"},
    stamped="queued_at",
)

log = logging.getLogger(__name__)


def dispatch_alerts(
    warehouse: Warehouse,
    threshold: float = DROP_THRESHOLD_POINTS,
    send: Sender | None = None,
    writer: RecommendationWriter | None = None,
) -> DataFrame:
    """Deliver, log and return the current period's alerts that have not been logged yet.

    Each alert is written to the outbox table exactly once, then passed to `send` if provided.
    It is logged only after delivery, so a failed delivery is retried on the next run.
    """
    spark = warehouse.spark
    margin_alerts, demand_alerts = run_concurrently(
        spark,
        lambda: _collect_new_margin_alerts(
            warehouse, threshold, writer or get_configured_writer(spark)
        ),
        lambda: _collect_new_demand_alerts(warehouse),
    )
    alerts = margin_alerts + demand_alerts
    delivered = []
    if alerts:
        outbox = warehouse.table(ALERT_OUTBOX)
        outbox.append(_exclude_existing(outbox, _alerts_to_df(spark, alerts)))
    try:
        for alert in alerts:
            if send:
                send(HEADINGS[alert.alert_type], alert.message)
            delivered.append(alert)
    finally:
        if delivered:
            warehouse.table(ALERT_LOG).append(_alerts_to_df(spark, delivered))
    return _alerts_to_df(spark, delivered)


def _collect_new_margin_alerts(
    warehouse: Warehouse, threshold: float, writer: RecommendationWriter | None
) -> list[Row]:
    alerts = _with_alert_type(
        find_margin_alerts(warehouse, threshold), MARGIN_DROP, "recent_margin_pct"
    )
    new_alerts = _exclude_existing(warehouse.table(ALERT_LOG), alerts)
    return with_recommendations(new_alerts, writer).select(*_ALERT_COLUMNS).collect()


def _collect_new_demand_alerts(warehouse: Warehouse) -> list[Row]:
    """None if the forecast cannot be read for any reason, since margin alerts do not need it."""
    try:
        alerts = _with_alert_type(
            find_demand_alerts(warehouse), DEMAND_DROP, "expected_change_pct"
        )
        return (
            _exclude_existing(warehouse.table(ALERT_LOG), alerts)
            .select(*_ALERT_COLUMNS)
            .collect()
        )
    except Exception:
        log.exception(
            "The forecast could not be checked, so there are no demand alerts"
        )
        return []


def _with_alert_type(alerts: DataFrame, alert_type: str, metric_col: str) -> DataFrame:
    columns = {
        "alert_type": lit(alert_type),
        "metric_value": col(metric_col).cast(MONEY),
    }
    return alerts.withColumns(columns)


def _exclude_existing(table: Table, alerts: DataFrame) -> DataFrame:
    """Drop alerts already in `table`. The few alerts are collected to filter the table scan."""
    alert_rows = alerts.collect()
    stored = table.read_or_empty().where(
        col("period_end").isin([day_literal(alert.period_end) for alert in alert_rows])
        & col("stock_code").isin([alert.stock_code for alert in alert_rows])
    )
    incoming = _alerts_to_df(table.spark, alert_rows, alerts.schema.toDDL())
    return find_new_rows(incoming, stored, list(_ALERT_KEY_COLUMNS))


def _alerts_to_df(
    spark: SparkSession, alerts: Sequence[Row], schema: str = to_ddl(_ALERT_COLUMNS)
) -> DataFrame:
    return create_literal_df(spark, (alert.asDict() for alert in alerts), schema)


def alert_run(
    spark: SparkSession, folder: str, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Run the alert job in a trial warehouse and return the alerts that it delivers and logs."""
    return dispatch_alerts(Warehouse.trial(spark, folder), threshold).drop("message")
