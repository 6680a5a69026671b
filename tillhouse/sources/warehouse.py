"""The warehouse: a folder of tables on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import files
from tillhouse.functions.dates import DayRange
from tillhouse.scratch import Scratch
from tillhouse.sources.schemas import FACT_SALES, WAREHOUSE_TABLES, TableSpec
from tillhouse.sources.tables import ParquetExport, Table

_READY = "_READY"


def export_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a table's plain Parquet export in `folder`."""
    return f"{folder.rstrip('/')}/{spec.name}.parquet"


class Warehouse:
    """A collection of tables stored under `root`.

    Each table uses the export `<root>/<name>.parquet`, if present, as its initial data, so a folder
    of exports is already a valid warehouse. If `base` is given, initial data comes from that
    warehouse instead. A reset switches to a new folder of exports, `<root>/generation=<n>`.
    """

    def __init__(self, spark: SparkSession, root: str, base: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._base = base

    @classmethod
    def trial(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create a temporary warehouse that overlays the one at `root`, or is empty without it.

        Nothing is copied and `root` is never modified, so any job can be dry-run on production
        data. The trial's output is deleted when the Spark application ends.
        """
        base = None if root is None else cls(spark, root)
        return cls(spark, Scratch(spark).new_path(), base)

    def table(self, spec: TableSpec) -> Table:
        active_folder = self.home()
        if self._base and active_folder == self.root and not spec.of_stream:
            origin = self._base.table(spec)
        else:
            origin = ParquetExport(self.spark, spec, export_path(active_folder, spec))
        return Table(self.spark, spec, f"{active_folder}/{spec.name}", origin)

    def written_tables(self) -> list[str]:
        """Return the names of the tables that any job has written to."""
        version_folders = files.matching(self.spark, f"{self.home()}/*/_versions")
        return [path.split("/")[-2] for path in version_folders]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def facts(self, days: DayRange | None = None) -> DataFrame:
        """Read the sales facts in `days` with partition pruning, or all facts by default."""
        facts_df = self.table(FACT_SALES).read(days)
        return facts_df.where(days.holds()) if days else facts_df

    def facts_of_year(self, year: int | None) -> DataFrame:
        return self.facts(None if year is None else DayRange.of_year(year))

    def latest_day(self) -> date | None:
        """Return the latest fact date, which every job uses as the current date."""
        return self.table(FACT_SALES).latest_day()

    def create_views(self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for spec in specs:
            self.table(spec).read_or_empty().createOrReplaceTempView(spec.name)

    def home(self) -> str:
        """Return the folder containing the current tables and their checkpoints and models."""
        ready_markers = files.matching(self.spark, f"{self.root}/generation=*/{_READY}")
        return (
            ready_markers[-1].removesuffix(f"/{_READY}") if ready_markers else self.root
        )

    @contextmanager
    def next_generation(self) -> Iterator[str]:
        """Yield a new generation folder, which atomically becomes `home` if the block succeeds."""
        generation_paths = files.matching(self.spark, f"{self.root}/generation=*")
        next_number = (
            max((int(path.rpartition("=")[2]) for path in generation_paths), default=0)
            + 1
        )
        folder = f"{self.root}/generation={next_number:04d}"
        yield folder
        files.touch(self.spark, f"{folder}/{_READY}")
