"""Run streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Warehouse

# State is never evicted, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of `updates` and the `foreachBatch` function called with each batch and its id."""

    warehouse: Warehouse
    name: str
    updates: DataFrame
    apply: Callable[[DataFrame, int], None]

    def start(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if unset.

        `state_partitions` cannot change after the first start, so size it for the expected state
        growth. It defaults to `spark.sql.shuffle.partitions`.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option(
                "checkpointLocation", f"{self.warehouse.home()}/streams/{self.name}"
            )
            .trigger(**trigger)
        )
        spark = self.warehouse.spark
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONF.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _query_start_lock, _temporary_conf(spark, settings):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(state_partitions=state_partitions).awaitTermination()

    def try_out(self) -> None:
        """Process all available input in a trial run.

        The state is discarded, so its partition count can default to the current parallelism.
        """
        spark = self.warehouse.spark
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        self.catch_up(int(shuffle_partitions or spark.sparkContext.defaultParallelism))


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a starting query can copy them."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
