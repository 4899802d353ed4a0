"""Streaming jobs over landed files. They use no watermarks, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from scorebook.documents.parsing import parse_documents
from scorebook.operators.groups import aggregate
from scorebook.sources.landings import is_document
from scorebook.streaming.sink import LiveTable, start_idempotent_loads
from scorebook.tables import Table
from scorebook.warehouse.store import TableStore

WINDOW_LENGTH = "28 days"
WINDOW_SLIDE = "7 days"
# Spark aligns windows to the Unix epoch (1970-01-01, a Thursday). This offset makes them start on Monday.
WINDOW_START_OFFSET = "4 days"

FILE_VERSIONS = Table(
    "file_versions",
    {
        "file_name": "string",
        "body_sha256": "string",
        "size_bytes": "bigint",
        "body": "string",
    },
    key=("file_name", "body_sha256"),
)

WINDOW_COUNTS = Table(
    "window_counts",
    {"window_start": "string", "landings": "bigint", "rejected": "bigint"},
    key=("window_start",),
)


def start_file_versions_stream(
    landings: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each distinct document version, including its body, exactly once.

    The deduplication state holds only each version's file name and hash, never its body.
    """
    store = TableStore(landings.sparkSession, location)
    versions = landings.where(is_document() & col("body").isNotNull()).selectExpr(
        "file_name",
        "sha2(body, 256) AS body_sha256",
        "octet_length(body) AS size_bytes",
        "body",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.append({FILE_VERSIONS: batch}, batch_id=batch_id)

    return start_idempotent_loads(
        versions.dropDuplicates(list(FILE_VERSIONS.key)), store, write_batch, every
    )


def read_file_versions(spark: SparkSession, location: str) -> DataFrame:
    """Read the file versions written by `start_file_versions_stream`."""
    return TableStore(spark, location).read(FILE_VERSIONS)


def start_reject_rates_stream(
    landings: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that validates landings and counts them in four-week sliding windows starting on Mondays (UTC).

    Bodies are parsed before the shuffle. Only the validation results are shuffled, to deduplicate
    landings across micro-batches.
    """
    validation_results = parse_documents(landings.where(is_document())).select(
        "file_id", "landed_at", "reason"
    )
    window = F.window("landed_at", WINDOW_LENGTH, WINDOW_SLIDE, WINDOW_START_OFFSET)
    deduplicated = validation_results.dropDuplicates(["file_id"])
    counts = aggregate(
        deduplicated, [window], landings=count("*"), rejected=count("reason")
    )
    # Derive the date from epoch seconds, since a cast would use the session time zone.
    counts = counts.withColumn(
        "window_start",
        expr("date_from_unix_date(int(unix_seconds(window.start) div 86400))"),
    )
    return LiveTable(landings.sparkSession, location, WINDOW_COUNTS).follow(
        counts, every
    )


def read_reject_rates(spark: SparkSession, location: str) -> DataFrame:
    """Read the window counts written by `start_reject_rates_stream` and add the fraction of landings rejected."""
    return (
        LiveTable(spark, location, WINDOW_COUNTS)
        .read()
        .withColumn("reject_share", expr("rejected / landings"))
    )
