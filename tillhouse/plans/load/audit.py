"""Audit logging: one record per load run, along with its quality check results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    sort_array,
    struct,
    timestamp_diff,
    when,
)

from tillhouse.functions.dates import month_start, utc_now
from tillhouse.functions.money import or_zero
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.intake.quality import Check, checks_to_df
from tillhouse.sources.schemas import (
    COMPLETED,
    ETL_QUALITY_CHECK,
    ETL_RUN_LOG,
    FAILED,
    RUNNING,
    WARNING,
    to_ddl,
)
from tillhouse.sources.warehouse import Warehouse


@dataclass
class RunRecord:
    """The audit record for a load run.

    `late_rows` counts clean lines dated on or before the watermark. It is reported but not stored.
    """

    run_id: int
    source_path: str
    status: str = RUNNING
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    source_rows: int | None = None
    clean_rows: int | None = None
    rejected_rows: int | None = None
    candidate_fact_rows: int | None = None
    late_rows: int | None = None
    inserted_fact_rows: int | None = None
    last_source_date: date | None = None
    error_message: str | None = None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        columns = {**ETL_RUN_LOG.stored_columns, "late_rows": "bigint"}
        return create_literal_df(spark, [asdict(self)], to_ddl(columns))


@contextmanager
def logged_run(warehouse: Warehouse, source_path: str) -> Iterator[RunRecord]:
    """Log the start of a run, yield its record for the caller to populate, then log its outcome.

    The run is marked as failed if the block raises or sets `error_message`. A killed run stays
    in the log as running.
    """
    run_log = warehouse.table(ETL_RUN_LOG)
    record = RunRecord(run_log.next_serial(), source_path)
    run_log.append(record.as_frame(warehouse.spark))
    try:
        yield record
    except BaseException as error:
        record.error_message = f"{type(error).__name__}: {error}"
        raise
    finally:
        record.status = FAILED if record.error_message else COMPLETED
        record.finished_at = utc_now()
        other_runs = run_log.read().where(col("run_id") != record.run_id)
        finished_run = record.as_frame(warehouse.spark).select(*other_runs.columns)
        run_log.replace(other_runs.unionByName(finished_run).hint("rebalance"))


def log_checks(warehouse: Warehouse, run_id: int, checks: Sequence[Check]) -> None:
    """Append a run's check results to the quality check log under its `run_id`."""
    results = checks_to_df(warehouse.spark, checks).withColumn("run_id", lit(run_id))
    warehouse.table(ETL_QUALITY_CHECK).append(results)


def summarise_runs(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Summarise each run's duration, check results and, if incomplete, the next completed run."""
    failed_names = collect_list(when(col("status") == FAILED, col("check_name")))
    check_summary = (
        checks.groupBy("run_id", "check_name")
        .agg(max_by("status", struct("checked_at", "quality_check_id")).alias("status"))
        .groupBy("run_id")
        .agg(
            count("*").alias("check_count"),
            count_if(col("status") == WARNING).alias("warning_count"),
            sort_array(failed_names).alias("failed"),
        )
    )
    duration_micros = timestamp_diff("MICROSECOND", "started_at", "finished_at")
    return (
        _with_next_completed_run(runs)
        .join(check_summary, "run_id", "left")
        .select(
            "run_id",
            "status",
            (duration_micros / 1e6).alias("duration_seconds"),
            or_zero("check_count").alias("check_count"),
            or_zero("warning_count").alias("warning_count"),
            when(array_size("failed") > 0, array_join("failed", ",")).alias(
                "failed_checks"
            ),
            "recovered_by",
        )
    )


def _with_next_completed_run(runs: DataFrame) -> DataFrame:
    """Add `recovered_by`, the ID of the next completed run, for runs that did not complete.

    Search the run's own month first, then fall back to the first completed run of a later month.
    """
    is_completed = col("status") == COMPLETED
    completed_run = when(is_completed, struct("started_at", "run_id"))
    month = month_start(col("started_at").cast("date"))
    month_window = Window.partitionBy(month).orderBy(desc("started_at"), desc("run_id"))
    first_per_month = (
        runs.groupBy(month)
        .agg(F.min(completed_run).alias("run"))
        .agg(collect_list("run"))
    )
    later_runs = F.filter("openers", lambda run: run.started_at > col("started_at"))
    next_completed = coalesce(
        F.min(completed_run).over(month_window), array_min(later_runs)
    )
    return runs.withColumn("openers", first_per_month.scalar()).withColumn(
        "recovered_by", when(~is_completed, next_completed["run_id"])
    )


def load_audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every logged load with its duration, failed checks and recovery run, if any."""
    warehouse = Warehouse(spark, folder)
    return summarise_runs(
        warehouse.read(ETL_RUN_LOG), warehouse.read(ETL_QUALITY_CHECK)
    )
