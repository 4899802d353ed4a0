"""Build a Spark session with the recommended configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, these timestamps have statistics that let scans skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Documents are tens of kilobytes each; the default of 4096 rows would make batches of hundreds of megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Ball-by-ball data compresses about 20x, so even a small input can justify its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Disable cached file listings so warehouse views can use bucketing and still see other sessions' loads.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DOCUMENT_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def document_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit document batches to a few megabytes, without overriding sizes set on the session.

    With Spark's defaults a batch of documents takes hundreds of megabytes, and tasks mostly wait for memory.
    """
    unset_keys = [
        key for key in _DOCUMENT_BATCH_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _DOCUMENT_BATCH_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("scorebook")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
