"""Join a stream of deliveries to a stream of matches, regardless of arrival order or lateness.

With unbounded lateness no row can be evicted, so a state store would have to hold every delivery. Instead, the
few columns the join needs are stored in a Parquet table, and each micro-batch is processed with batch joins and
committed together with its results. With bounded lateness, Spark's watermarked stream-stream join is used.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scorebook.streaming.sink import CHECKPOINT_DIR, start_idempotent_loads
from scorebook.tables import Table
from scorebook.warehouse.scratch import materialize_to_parquet
from scorebook.warehouse.store import StagedWrite, TableStore

MAX_GAP = timedelta(hours=1)

_DELIVERY_COLUMNS = {
    "innings_id": "bigint",
    "match_id": "string",
    "batter": "string",
    "runs_total": "int",
}
_MATCH_COLUMNS = {"match_id": "string", "date": "string", "gender": "string"}

JOINED_DELIVERIES = Table(
    "paired_deliveries", {**_DELIVERY_COLUMNS, **_MATCH_COLUMNS}, key=("innings_id",)
)
# All deliveries and matches received so far. `stamp` is `created_at` in epoch microseconds.
ARRIVALS = Table(
    "arrivals", {**JOINED_DELIVERIES.columns, "is_match": "boolean", "stamp": "bigint"}
)

_JOIN_STATE_PATH = f"{CHECKPOINT_DIR}/state"


def start_delivery_join_stream(
    deliveries: DataFrame,
    matches: DataFrame,
    location: str,
    max_gap: timedelta = MAX_GAP,
    every: str | None = None,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Start a stream that enriches each delivery with its match's date and gender and appends it exactly once.

    Rows join only if their `created_at` timestamps are within `max_gap`. To keep the state bounded, set
    `watermark_delay` (e.g. '30 days'), provided no row ever arrives further than that behind the latest event time.
    """
    store = TableStore(deliveries.sparkSession, location)
    max_gap_micros = max_gap // timedelta(microseconds=1)
    # A job that has already buffered rows in a state store must keep using the stream-stream join.
    if not watermark_delay and not store.folder.exists(_JOIN_STATE_PATH):
        timestamp_expr = "unix_micros(created_at) AS stamp"
        arrivals = deliveries.selectExpr(
            *_DELIVERY_COLUMNS, "false AS is_match", timestamp_expr
        ).unionByName(
            matches.selectExpr(*_MATCH_COLUMNS, "true AS is_match", timestamp_expr),
            allowMissingColumns=True,
        )
        return start_idempotent_loads(
            ARRIVALS.conform(arrivals),
            store,
            partial(_join_batch, store, max_gap_micros),
            every,
        )

    deliveries = deliveries.select(*_DELIVERY_COLUMNS, "created_at")
    matches = matches.select(
        *_MATCH_COLUMNS, col("created_at").alias("match_created_at")
    )
    gap_micros = F.abs(unix_micros("created_at") - unix_micros("match_created_at"))
    is_within_gap = gap_micros <= max_gap_micros
    if watermark_delay:
        deliveries = deliveries.withWatermark("created_at", watermark_delay)
        matches = matches.withWatermark("match_created_at", watermark_delay)
        # Spark needs a time range condition to evict state. The extra hour covers daylight saving transitions.
        tolerance = lit(max_gap + timedelta(hours=1))
        is_within_gap &= col("created_at").between(
            col("match_created_at") - tolerance, col("match_created_at") + tolerance
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.append({JOINED_DELIVERIES: batch}, batch_id=batch_id)

    return start_idempotent_loads(
        deliveries.join(matches, "match_id").where(is_within_gap),
        store,
        write_batch,
        every,
    )


def read_joined_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read the joined rows written by `start_delivery_join_stream`."""
    return TableStore(spark, location).read(JOINED_DELIVERIES)


def read_unmatched_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read the deliveries for which `start_delivery_join_stream` has not yet received a match record."""
    store = TableStore(spark, location)
    if store.folder.exists(_JOIN_STATE_PATH):
        checkpoint_path = store.folder.path(CHECKPOINT_DIR)
        deliveries, matches = (
            spark.read.load(checkpoint_path, "statestore", joinSide=side).select(
                "value.*"
            )
            for side in ("left", "right")
        )
    else:
        arrivals = store.read(ARRIVALS).withColumn(
            "created_at", timestamp_micros("stamp")
        )
        deliveries = arrivals.where("NOT is_match").select(
            *_DELIVERY_COLUMNS, "created_at"
        )
        matches = arrivals.where("is_match").select("match_id")
    return deliveries.join(matches, "match_id", "left_anti")


def _join_batch(
    store: TableStore, most_apart: int, batch: DataFrame, batch_id: int
) -> None:
    """Join a micro-batch to itself and to earlier arrivals, then commit the batch and its results as one load."""
    with store.drafting() as staging_dir:
        staged_arrivals = StagedWrite(f"{staging_dir}/arrivals")
        staged_joined = StagedWrite(f"{staging_dir}/pairs")
        time_range = Observation()
        batch = batch.observe(
            time_range, F.min("stamp").alias("first"), F.max("stamp").alias("last")
        )
        incoming = materialize_to_parquet(
            batch, store.folder.path(staged_arrivals.name)
        )
        min_ts, max_ts = (time_range.get[metric] or 0 for metric in ("first", "last"))
        # Parquet min/max statistics let the scan skip data too far outside the batch's time range to join.
        existing = store.read(ARRIVALS).where(
            col("stamp").between(min_ts - most_apart, max_ts + most_apart)
        )
        joined = _join_arrivals(
            incoming, incoming.unionByName(existing), most_apart
        ).union(_join_arrivals(existing, incoming, most_apart))
        joined.write.parquet(store.folder.path(staged_joined.name))
        store.append(
            {ARRIVALS: staged_arrivals, JOINED_DELIVERIES: staged_joined},
            batch_id=batch_id,
        )


def _join_arrivals(
    delivery_source: DataFrame, match_source: DataFrame, most_apart: int
) -> DataFrame:
    """Join the deliveries in `delivery_source` to the matches in `match_source` within `most_apart` microseconds.

    A shuffle hash join with matches as the build side avoids a sort.
    """
    deliveries = delivery_source.where("NOT is_match").select(
        *_DELIVERY_COLUMNS, "stamp"
    )
    matches = match_source.where("is_match").selectExpr(
        *_MATCH_COLUMNS, "stamp AS match_stamp"
    )
    joined = deliveries.join(matches.hint("shuffle_hash"), "match_id")
    return JOINED_DELIVERIES.conform(
        joined.where(expr("abs(stamp - match_stamp)") <= most_apart)
    )
