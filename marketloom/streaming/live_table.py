"""A keyed table paired with the streaming query that updates it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketloom.runtime import SHUFFLE_PARTITIONS_KEY, get_partition_count
from marketloom.sources.keyed_table import KeyedTable

# Keep state in RocksDB on executor disks, and checkpoint only each micro-batch's changes.
# Row count tracking is disabled because it adds a read before every write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A `table`, the streaming `query` that writes to it, and the `columns` exposed to readers."""

    table: KeyedTable
    query: StreamingQuery
    columns: tuple[str, ...] = ("*",)

    def drained(self) -> DataFrame:
        """Wait for the query to terminate, then return the table's rows."""
        self.query.awaitTermination()
        return self.table.read().select(*self.columns)


def start_upsert_stream(
    changes: DataFrame,
    table: KeyedTable,
    out_dir: str,
    trigger_interval: str | None = None,
    process_batch: Callable[[DataFrame, int], None] | None = None,
) -> LiveTable:
    """Start a query that writes each micro-batch of `changes`, by default as an upsert to `table`.

    The table records each batch ID and ignores replays, giving exactly-once writes across restarts.
    The checkpoint is stored in ``<out_dir>/checkpoint``. The query runs every `trigger_interval`,
    such as ``"1 minute"``. Without an interval, it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(process_batch or table.upsert)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
    )
    with _use_state_store_conf(table.spark):
        return LiveTable(table, writer.start())


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure off-heap streaming state with `get_partition_count` partitions.

    Values already set on the session are not overridden. A query copies the configuration at
    startup, and adaptive query execution never changes its number of state partitions.
    """
    defaults = {SHUFFLE_PARTITIONS_KEY: get_partition_count(spark), **STATE_STORE_CONF}
    unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
