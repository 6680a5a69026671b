"""The five data quality checks that determine whether a source can be loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, row_number, when

from tillhouse.functions import lines as rules
from tillhouse.functions.dates import DayRange
from tillhouse.functions.money import or_zero
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.intake.cleaning import clean_source_lines, with_row_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.invoices import read_invoice_lines, source_path
from tillhouse.sources.schemas import FAILED, PASSED, WARNING, TableSpec, to_ddl
from tillhouse.sources.warehouse import Warehouse

CHECK_DETAILS = {
    "clean_rows_available": "Lines with a positive price and a quantity; a load needs one.",
    "unique_source_row_keys": "Lines whose key another line has, so that one would be lost.",
    "required_fact_values_present": "Invoice numbers, codes and times that priced lines lack.",
    "rejected_source_rows": "Lines set aside as unusable.",
    "negative_quantities_marked_as_returns": "Lines that take goods back outside a return.",
}

_CHECK_COLUMNS = {
    "check_name": "string",
    "observed_value": "bigint",
    "status": "string",
    "details": "string",
}

SOURCE_CHECK = TableSpec(
    "source_check",
    {"source_path": "string", **_CHECK_COLUMNS, "checked_at": "timestamp_ntz"},
    stamped="checked_at",
)


@dataclass(frozen=True)
class Check:
    """The logged result of a single data quality check."""

    check_name: str
    observed_value: int
    status: str
    details: str


@dataclass(frozen=True)
class SourceCounts:
    """Counts from a single scan of a source. `clean_by_day` omits days with no clean rows."""

    source_rows: int
    clean_rows: int
    missing_values: int
    negative_non_returns: int
    clean_by_day: dict[date, int]

    def clean_in(self, date_range: DayRange) -> int:
        return sum(self.clean_by_day.get(day, 0) for day in date_range)


def violation_counts(
    is_clean: Column, requires_values: Column | None = None
) -> list[Column]:
    """Return aggregate expressions that count clean rows and their rule violations.

    Missing values are counted on rows matching `requires_values`, which defaults to `is_clean`.
    """
    missing_count = when(
        is_clean if requires_values is None else requires_values, rules.missing_values()
    )
    return [
        count_if(is_clean).alias("clean_rows"),
        or_zero(F.sum(missing_count)).alias("missing_values"),
        count_if(is_clean & rules.is_unmarked_negative()).alias("negative_non_returns"),
    ]


def overall_status(rejected_count: Column) -> Column:
    """Return a group's most severe status from its `violation_counts` and rejected row count."""
    return (
        when(expr("clean_rows = 0 OR missing_values > 0"), FAILED)
        .when(rejected_count + col("negative_non_returns") > 0, WARNING)
        .otherwise(PASSED)
    )


def count_source(source_df: DataFrame, strict: bool = True) -> SourceCounts:
    """Count a source's rows and rule violations.

    A priced row missing its invoice, product or timestamp is lost revenue, so its missing values
    are always counted. The row counts as clean if `strict` is set, and as rejected otherwise.
    """
    is_clean = rules.is_priced() if strict else rules.is_loadable()
    daily_counts = (
        source_df.groupBy(rules.invoice_day().alias("day"))
        .agg(
            count("*").alias("source_rows"),
            *violation_counts(is_clean, rules.is_priced()),
        )
        .collect()
    )
    count_columns = (
        "source_rows",
        "clean_rows",
        "missing_values",
        "negative_non_returns",
    )
    return SourceCounts(
        **{name: sum(row[name] for row in daily_counts) for name in count_columns},
        clean_by_day={
            row.day: row.clean_rows
            for row in daily_counts
            if row.day and row.clean_rows
        },
    )


def flag_duplicate_keys(keyed_df: DataFrame) -> DataFrame:
    """Add `is_repeat`, which is true for all but one row per key.

    Newly keyed rows are still partitioned by `digest`, so no additional shuffle is needed.
    """
    key_window = Window.partitionBy("digest", "source_row_key").orderBy(
        "source_row_key"
    )
    return keyed_df.withColumn("is_repeat", row_number().over(key_window) > 1)


def count_duplicate_keys(flagged_df: DataFrame) -> int:
    return flagged_df.where("is_repeat").count()


def evaluate_checks(
    counts: SourceCounts, duplicate_count: int, strict: bool = True
) -> list[Check]:
    """Return the result of each check. Failures block a load; warnings do not."""
    missing_status = FAILED if strict else WARNING

    def check(
        name: str, observed: int, if_none: str = PASSED, if_any: str = PASSED
    ) -> Check:
        return Check(
            name, observed, if_any if observed else if_none, CHECK_DETAILS[name]
        )

    return [
        check("clean_rows_available", counts.clean_rows, if_none=FAILED),
        check("unique_source_row_keys", duplicate_count, if_any=FAILED),
        check(
            "required_fact_values_present", counts.missing_values, if_any=missing_status
        ),
        check(
            "rejected_source_rows",
            counts.source_rows - counts.clean_rows,
            if_any=WARNING,
        ),
        check(
            "negative_quantities_marked_as_returns",
            counts.negative_non_returns,
            if_any=WARNING,
        ),
    ]


def checks_to_df(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    return create_literal_df(spark, map(asdict, checks), to_ddl(_CHECK_COLUMNS))


def check_source(warehouse: Warehouse, path: str) -> DataFrame:
    """Validate the source at `path` without loading it, then record and return the results."""
    spark = warehouse.spark
    source_df = read_invoice_lines(spark, path)
    counts, duplicate_count = run_concurrently(
        spark,
        lambda: count_source(source_df),
        lambda: count_duplicate_keys(
            flag_duplicate_keys(with_row_keys(clean_source_lines(source_df)))
        ),
    )
    results_df = checks_to_df(spark, evaluate_checks(counts, duplicate_count))
    return warehouse.table(SOURCE_CHECK).append(
        results_df.withColumn("source_path", lit(path))
    )


def source_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five data quality checks on the source pending ingestion."""
    return check_source(Warehouse.trial(spark), source_path(folder)).select(
        *_CHECK_COLUMNS
    )
