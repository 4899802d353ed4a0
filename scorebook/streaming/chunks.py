"""Incrementally load files from a folder in chunks, committing each chunk before the next."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from scorebook.documents import flatten
from scorebook.operators.groups import first_per_group
from scorebook.plans.load import LoadReport, load_chunks, load_listed
from scorebook.sources.folder import FILES_PER_PAGE, listed
from scorebook.sources.manifest import Manifest
from scorebook.streaming.sink import start_foreach_batch
from scorebook.tables import MATCH_SOURCES
from scorebook.warehouse.folder import Folder
from scorebook.warehouse.layout import CHUNK
from scorebook.warehouse.warehouse import Warehouse

CHUNK_SIZE = 100
# A load's job startup overhead is roughly the time one core takes to process this many files.
FILES_PER_CORE = 400
# Limit the micro-batches for a large folder, since each one looks up its keys in the files of all earlier chunks.
BATCHES_PER_FOLDER = 3


def watch_folder(
    folder: str,
    warehouse: Warehouse,
    chunk_size: int = CHUNK_SIZE,
    *,
    with_officials: bool = False,
    every: str | None = None,
    on_chunk: Callable[[LoadReport], None] | None = None,
) -> StreamingQuery:
    """Start a stream that loads the folder's new and modified files, `chunk_size` at a time.

    Each chunk is one atomic load, so committed chunks survive a failure and readers never see a
    partial match. After a restart, Spark replays the unfinished chunk and already loaded data is
    skipped. A rejected file is retried whenever its modification time or size changes, so it can be
    fixed in place. Once a file name has been loaded, it is never read again.

    Small chunks would underutilise the cluster, so several are validated and written in parallel, then
    committed sequentially. A micro-batch holds enough chunks to keep the cluster busy or, for a large
    folder, a fraction of its files capped at `FILES_PER_PAGE`. Uncommitted work is lost on failure.

    The folder is polled at startup and, if the trigger interval `every` is set, whenever the stream catches up.
    """
    spark = warehouse.spark
    folder_key = hashlib.sha256(Folder(spark, folder).uri.encode()).hexdigest()
    manifest = Manifest(
        spark, warehouse.folder.path(f"_watched/{folder_key}"), chunk_size
    )

    def poll_folder() -> int:
        with listed(spark, folder) as listing:
            pending_files = listing.join(
                warehouse.read(MATCH_SOURCES), "file_name", "left_anti"
            )
            # Sort so that each chunk touches few partitions and buckets, since each one needs its own output file.
            sort_keys = warehouse.layout.key_bucket(
                "file_name"
            ), warehouse.layout.match_bucket(flatten.match_id())
            manifest.add_new_versions(pending_files, *sort_keys)
            return listing.count()

    def process_batch(versions: DataFrame, _batch_id: int) -> None:
        files_seen = 0
        for report in _load_versions(versions, folder, warehouse, with_officials):
            files_seen += report.seen
            if report.seen and on_chunk:
                on_chunk(report)
        if every and not files_seen:
            poll_folder()

    warehouse.prepare()
    target_batch_size = min(
        poll_folder() // BATCHES_PER_FOLDER + chunk_size, FILES_PER_PAGE
    )
    # An empty rate stream forces a micro-batch on every trigger, even if the manifest has no new entries.
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).where("false")
    chunks_per_batch = (
        max(
            FILES_PER_CORE * spark.sparkContext.defaultParallelism,
            target_batch_size,
            chunk_size,
        )
        // chunk_size
    )
    versions = manifest.stream(chunks_per_batch).unionByName(
        heartbeat.select(), allowMissingColumns=True
    )
    return start_foreach_batch(
        versions, manifest.folder.path("_checkpoint"), process_batch, every
    )


def load_in_chunks(
    folder: str,
    warehouse: Warehouse,
    chunk_size: int = CHUNK_SIZE,
    *,
    with_officials: bool = False,
) -> LoadReport:
    """Load all files added or modified since the last run, or resume an interrupted run. Blocks until done."""
    reports: list[LoadReport] = []
    query = watch_folder(
        folder,
        warehouse,
        chunk_size,
        with_officials=with_officials,
        on_chunk=reports.append,
    )
    query.awaitTermination()
    return sum(reports, LoadReport())


def _load_versions(
    versions: DataFrame, folder: str, warehouse: Warehouse, with_officials: bool
) -> Iterator[LoadReport]:
    """Load a micro-batch of manifest chunks, deduplicating by file name and keeping the latest poll's entry."""
    warehouse.finish_last_load()
    latest = first_per_group(versions, ["file_name"], [desc("poll")])
    chunk_sizes = {
        batch: size
        for _, batch, size in sorted(latest.groupBy("poll", "batch").count().collect())
    }
    chunks, last_committed = list(chunk_sizes), warehouse.last_load().get(CHUNK)
    if last_committed in chunk_sizes:
        chunks = chunks[chunks.index(last_committed) + 1 :]
    if len(chunks) == 1:
        yield load_listed(
            latest.where(col("batch") == chunks[0]),
            folder,
            warehouse,
            with_officials=with_officials,
        )
    elif chunks:
        chunk_index = array_position(lit(chunks), col("batch")).cast("int") - 1
        listing = latest.withColumn(CHUNK, chunk_index).where(col(CHUNK) >= 0)
        pending_sizes = {name: chunk_sizes[name] for name in chunks}
        yield from load_chunks(
            listing, pending_sizes, folder, warehouse, with_officials=with_officials
        )
