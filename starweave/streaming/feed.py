"""Exactly-once streaming writes to a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.sources.changelog import AppendTable
from starweave.sources.scratch import temporary_tables

# Late rows are never dropped, so state is unbounded. Use RocksDB to keep it on disk, off the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A streaming DataFrame and its sink table.

    Spark replays a micro-batch if the query stopped before committing it. Writes are idempotent
    per batch id, so nothing is lost or double-counted. The stream's checkpoint and state are
    stored in the table's directory, and must be moved or reset together with the table.

    Attributes:
        stream: the change stream; an aggregation emits the rows updated by each micro-batch.
        table: the sink that the changes are written to.
        finish: an optional transform from a micro-batch to table rows; it reads the batch once.
    """

    stream: DataFrame
    table: AppendTable
    finish: Callable[[DataFrame], DataFrame] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, for example with ``processingTime="1 minute"``."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.store.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._write_batch)
        )
        with _with_default_conf(self.stream.sparkSession, _STATE_STORE_CONF):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.table.has(label):
            # The batch is already written, but it must be recomputed to advance the state store.
            batch.write.format("noop").mode("append").save()
        else:
            with temporary_tables():
                self.table.write(self.finish(batch) if self.finish else batch, label)


def count_rows_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit a running count, ``n_rows``, and an ``is_new`` flag for each key in a micro-batch."""
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a burst
    of retries of one row doesn't skew a single task.
    """
    return (
        count_rows_by_key(stream, stream.columns)
        .filter("is_new")
        .select(*stream.columns)
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A stream copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
