"""The command line: one command per job, each taking the warehouse folder first.

The exit status is 1 if a quality check failed, so that a scheduler notices.
"""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.margins import DROP_THRESHOLD_POINTS
from tillhouse.plans.alerts.dispatch import dispatch_alerts
from tillhouse.plans.alerts.webhook import Sender, make_webhook_sender
from tillhouse.plans.dashboard.estimates import store_daily_sketches
from tillhouse.plans.forecast.publish import publish_forecast
from tillhouse.plans.intake.landing import validate_folder, ingest_folder
from tillhouse.plans.intake.profile import profile_lines
from tillhouse.plans.intake.quality import check_source
from tillhouse.plans.intake.workbooks import ingest_workbooks
from tillhouse.plans.load.audit import RunRecord
from tillhouse.plans.load.delivered import load_deliveries
from tillhouse.plans.load.loader import (
    LoadOptions,
    StoredChunk,
    load_late_lines,
    run_load,
)
from tillhouse.plans.models.demand_model import evaluate_demand_model
from tillhouse.plans.models.repeat_purchase import evaluate_repeat_purchase_model
from tillhouse.plans.models.seasonal import evaluate_seasonal_model
from tillhouse.plans.nightly import run_nightly
from tillhouse.plans.upkeep import compaction, lifecycle, repair, restatement, summary
from tillhouse.reports import REPORT_KEYS, REPORTS, TABLES
from tillhouse.scratch import Scratch
from tillhouse.session import build_session
from tillhouse.sources.archive import read_archive, unpack_archive
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.invoices import read_invoice_lines
from tillhouse.sources.schemas import FACT_SALES, FAILED, INVOICE_LINES, to_ddl
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads, products, totals, watches
from tillhouse.streaming.inputs import read_parquet_stream

# The address is a secret, so it is taken from the environment and not from the command line.
WEBHOOK_ENV_VAR = "TILLHOUSE_WEBHOOK_URL"

MAX_DISPLAY_ROWS = 50

MAINTENANCE_JOBS = {
    "partition-facts": compaction.partition_facts,
    "repair-dimensions": repair.repair_dimensions,
    "restate-costs": restatement.restate_costs,
    "merge-summary": summary.merge_new_facts,
    "rebuild-summary": summary.rebuild_summary,
    "sketch-days": store_daily_sketches,
    "clean-forecasts": lifecycle.delete_unfinished_forecasts,
}

MODELS = {
    "seasonal": (evaluate_seasonal_model, ["stock_code", "week_start"]),
    "demand": (evaluate_demand_model, ["stock_code", "week_start"]),
    "repeat-purchase": (evaluate_repeat_purchase_model, ["customer_id"]),
}

# Each stream job, the kind of Parquet rows that it reads, and how to read what it maintains.
STREAMS = {
    "fact-load": (loads.fact_load_job, INVOICE_LINES, Warehouse.facts),
    "products": (
        products.product_upsert_job,
        INVOICE_LINES,
        products.products_with_line_counts,
    ),
    "daily-kpis": (totals.daily_kpis_job, INVOICE_LINES, totals.DAILY_KPIS.read),
    "weekly-revenue": (totals.weekly_revenue_job, INVOICE_LINES, totals.weekly_revenue),
    "customer-orders": (
        totals.customer_orders_job,
        INVOICE_LINES,
        totals.CUSTOMER_ORDERS.read,
    ),
    "quality": (totals.quality_monitor_job, INVOICE_LINES, totals.SOURCE_QUALITY.read),
    "margin-watch": (watches.margin_watch_job, FACT_SALES, watches.open_margin_drops),
    "forecast-tracking": (
        watches.forecast_tracking_job,
        FACT_SALES,
        watches.forecast_tracking,
    ),
}
CSV_STREAM = "csv-landing"


def setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the warehouse, or reset it to empty tables."""
    lifecycle.reset_warehouse(warehouse)


def profile(warehouse: Warehouse, args: Namespace) -> None:
    """Show a source's rows and dates per year."""
    _show(
        profile_lines(read_invoice_lines(warehouse.spark, args.source)).orderBy(
            "period"
        )
    )


def check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run and record the quality checks on a source without loading it."""
    return _show_check_results(check_source(warehouse, args.source))


def load(warehouse: Warehouse, args: Namespace) -> bool:
    """Load the source's days after the mark."""

    def progress(record: RunRecord, chunk: StoredChunk) -> None:
        print(f"Run {record.run_id} stored {chunk.days.first} to {chunk.days.last}")

    options = LoadOptions(
        args.chunk_days, args.backfill, strict=not args.skip_incomplete
    )
    record = run_load(warehouse, args.source, options, progress).record
    return _show_check_results(record.as_frame(warehouse.spark), vertical=True)


def catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Load the source's lines that arrived after the mark had passed their day."""
    print(f"Appended {load_late_lines(warehouse, args.source).count()} late facts")


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Read a folder of CSV deliveries into one typed table."""
    print(f"Stored {ingest_folder(warehouse, args.source).count()} well-formed lines")


def ingest_xlsx(warehouse: Warehouse, args: Namespace) -> None:
    """Read all sheets of a folder of .xlsx workbooks into one typed table."""
    print(f"Stored {ingest_workbooks(warehouse, args.source).count()} valid rows")


def gate(warehouse: Warehouse, args: Namespace) -> bool:
    """Check each CSV delivery in a folder and release those that do not fail."""
    return _show_check_results(
        validate_folder(warehouse, args.source).orderBy("status", "file_name")
    )


def load_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Gate a folder of CSV deliveries and load their lines once, even if files were resent."""
    with Scratch(warehouse.spark) as scratch:
        parsed = Deliveries.in_folder(warehouse.spark, args.source, scratch)
        print(f"Appended {load_deliveries(warehouse, parsed).count()} facts")


def restore(warehouse: Warehouse, args: Namespace) -> None:
    """Write the archived CSV deliveries back out as a landing folder."""
    unpack_archive(read_archive(warehouse.spark, warehouse.root), args.target)


def forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Forecast the next full week and save it as a new run."""
    _show(publish_forecast(warehouse).header)


def alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Deliver and log this period's margin and demand alerts."""
    _show(dispatch_alerts(warehouse, args.threshold, _get_sender()))


def nightly(warehouse: Warehouse, args: Namespace) -> bool:
    """Load, forecast and alert."""
    options = LoadOptions(strict=not args.skip_incomplete)
    result = run_nightly(warehouse, args.source, args.threshold, _get_sender(), options)
    _show(result.summary(), vertical=True)
    return result.load.record.status == FAILED


def upkeep(warehouse: Warehouse, args: Namespace) -> None:
    """Run a maintenance job."""
    if args.file_mb and args.job != "partition-facts":
        raise SystemExit(f"{args.job} takes no file size")
    options = {"target_file_bytes": args.file_mb << 20} if args.file_mb else {}
    MAINTENANCE_JOBS[args.job](warehouse, **options)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge fragmented tables, and list the folders that may be expired."""
    print(*lifecycle.compact(warehouse), sep="\n")


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Fit a model, and show or write what it makes of held-out data."""
    evaluate, keys = MODELS[args.model]
    _write_or_show(evaluate(warehouse), args.output, keys)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the new files in a folder, once or continuously."""
    if args.job == CSV_STREAM:
        job = loads.landing_job(warehouse, args.source, args.files_per_batch)
    else:
        make_job, spec, _ = STREAMS[args.job]
        schema = to_ddl(spec.stored_columns)
        rows = read_parquet_stream(
            warehouse.spark, args.source, schema, args.files_per_batch
        )
        job = make_job(warehouse, rows)
    job.start(args.every, args.state_partitions).awaitTermination()


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Show the start of a report, or write all of it as Parquet."""
    query = REPORTS[args.name]
    if args.year is not None and "year" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} cannot be limited to a year")
    options = {} if args.year is None else {"year": args.year}
    _write_or_show(
        query(warehouse.spark, warehouse.root, **options),
        args.output,
        REPORT_KEYS[query],
    )


def live(warehouse: Warehouse, args: Namespace) -> None:
    """Show the start of the table that a stream maintains, or write all of it as Parquet."""
    read = loads.landed_by_day if args.job == CSV_STREAM else STREAMS[args.job][-1]
    rows = read(warehouse)
    _write_or_show(rows, args.output, keys=rows.columns[:2])


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run your own Spark SQL on the warehouse's tables."""
    warehouse.create_views(TABLES)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _write_or_show(
    rows: DataFrame, output: str | None, keys: Sequence[str] = ()
) -> None:
    rows = rows.orderBy(*keys) if keys else rows
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _get_sender() -> Sender | None:
    url = os.environ.get(WEBHOOK_ENV_VAR)
    return make_webhook_sender(url) if url else None


def _show(rows: DataFrame, vertical: bool = False) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False, vertical=vertical)


def _show_check_results(rows: DataFrame, vertical: bool = False) -> bool:
    """Show rows that have a `status`, and tell whether any of them failed."""
    _show(rows, vertical)
    return not rows.where(col("status") == FAILED).isEmpty()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales mart on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, source: str | None = None) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        arguments = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        arguments.set_defaults(run=run)
        arguments.add_argument("warehouse", help="the warehouse folder")
        if source:
            arguments.add_argument("source", help=source)
        return arguments

    invoices = "invoice lines: a Parquet, CSV or .xlsx file, or a folder of them"
    for run in (setup, forecast, compact):
        command(run)
    for run in (profile, check, catch_up):
        command(run, invoices)
    for run in (ingest, gate, load_csv):
        command(run, "a folder of CSV deliveries")
    command(ingest_xlsx, "a folder of .xlsx workbooks")
    loading = command(load, invoices)
    overnight = command(nightly, invoices)
    for arguments in (loading, overnight):
        arguments.add_argument(
            "--skip-incomplete",
            action="store_true",
            help="set such lines aside instead of failing",
        )
    for arguments in (command(alerts), overnight):
        arguments.add_argument(
            "--threshold",
            type=float,
            default=DROP_THRESHOLD_POINTS,
            help="in margin points",
        )
    command(restore).add_argument("target", help="a new folder")

    option = command(upkeep).add_argument
    option("job", choices=MAINTENANCE_JOBS)
    option(
        "--file-mb", type=int, help="the size of the files that partition-facts aims at"
    )

    option = loading.add_argument
    option(
        "--chunk-days", type=int, default=0, help="days to load at a time; 0 loads all"
    )
    option("--backfill", action="store_true", help="go on until the source is used up")

    option = command(stream, "the folder to watch").add_argument
    option("job", choices=[*STREAMS, CSV_STREAM])
    option("--every", help="keep running with this interval, such as '5 minutes'")
    option("--files-per-batch", type=int)
    option("--state-partitions", type=int, help="fixed for good by the first start")

    def reading(run: Callable) -> ArgumentParser:
        arguments = command(run)
        arguments.add_argument(
            "--output", help="a new folder to write the whole result to"
        )
        return arguments

    option = reading(report).add_argument
    option("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    option("--year", type=int)
    reading(live).add_argument("job", choices=[*STREAMS, CSV_STREAM])
    reading(train).add_argument("model", choices=MODELS)
    reading(sql).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    has_failed = args.run(Warehouse(build_session(), args.warehouse), args)
    return 1 if has_failed else 0
