"""Capture scan and shuffle metrics for a code block from the session's SQL status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_ROW_COUNT_METRICS = ("number of output rows", "shuffle records written")


class OperatorMetrics(NamedTuple):
    """An executed physical operator and the number of rows it output or shuffled."""

    description: str
    rows: int

    def scans(self, column: str) -> bool:
        return (
            self.description.startswith("FileScan") and f"{column}#" in self.description
        )


@contextmanager
def recorded_steps(spark: SparkSession) -> Iterator[list[OperatorMetrics]]:
    """Yield a list that is populated with scan and exchange metrics when the block exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    steps = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    baseline_id = get_last_execution_id()
    yield steps
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        entries = status_store.executionMetrics(execution_id).mkString("\t").split("\t")
        values_by_id = dict(entry.split(" -> ") for entry in entries if entry)
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(("Scan", "Exchange")):
                metrics = [
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() in _ROW_COUNT_METRICS
                ]
                counts = (
                    values_by_id.get(str(metric.accumulatorId()), "0")
                    for metric in metrics
                )
                steps.append(
                    OperatorMetrics(
                        node.desc(), sum(int(n.replace(",", "")) for n in counts)
                    )
                )
