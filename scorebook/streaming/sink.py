"""Exactly-once streaming sinks that commit each micro-batch to a table store as one load.

Each load records its batch ID, so a batch that Spark replays after a restart is detected and skipped.
Every job has its own location, which holds both its tables and its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from scorebook.operators.groups import first_per_group
from scorebook.tables import Table
from scorebook.warehouse.store import TableStore

BatchHandler = Callable[[DataFrame, int], None]

BATCHES_PER_SNAPSHOT = 50
CHECKPOINT_DIR = "_checkpoint"


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: BatchHandler,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query.

    If `every` is a trigger interval such as '1 minute', the query runs indefinitely. Otherwise it
    processes the available data and stops.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_idempotent_loads(
    stream: DataFrame,
    store: TableStore,
    write_batch: BatchHandler,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` for each batch not yet committed to `store`. It must record `batch_id` in its commit."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_load().get("batch_id", -1):
            write_batch(batch, batch_id)
        else:
            # Force evaluation, since Spark only commits a batch's state if its rows are computed.
            batch.write.format("noop").mode("append").save()

    return start_foreach_batch(
        stream, store.folder.path(CHECKPOINT_DIR), process_batch, every, output_mode
    )


class LiveTable:
    """A merge-on-read table that a stream upserts into by key.

    Each micro-batch appends only its changed rows, and readers select the latest row per key.
    The table is periodically compacted into a full snapshot to keep reads cheap.
    """

    def __init__(self, spark: SparkSession, location: str, table: Table):
        self.store = TableStore(spark, location)
        self.table = table

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.store.read_with_load_id(self.table))

    def follow(self, aggregated: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts the output of a stateful stream. Spark manages the stream's state."""
        return start_idempotent_loads(
            aggregated, self.store, self._store_changes, every, "update"
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.table.key, [desc("load_id")]).select(
            *self.table.columns
        )

    def _store_changes(self, changes: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT:
            self.store.append({self.table: changes}, batch_id=batch_id)
        else:
            next_load_id = self.store.last_load().get("load_id", 0) + 1
            versioned_changes = self.table.conform(changes).withColumn(
                "load_id", lit(next_load_id)
            )
            snapshot = self._latest(
                versioned_changes.unionByName(self.store.read_with_load_id(self.table))
            )
            self.store.replace({self.table: snapshot}, batch_id=batch_id)
