"""Warehouse bucketing and partitioning, designed so that joins avoid a shuffle and lookups skip most files."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from scorebook.warehouse.folder import Folder

KEY_BUCKET = "key_bucket"
# Catch-all partition for writes too small to partition by key. It may contain any key, so every lookup scans it.
MIXED_KEY_BUCKET = -1
# Column holding the zero-based index of each row's load when several loads are written together.
CHUNK = "chunk"

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """A warehouse's physical layout, set by the first writer and immutable afterwards.

    `matches` and `innings` are bucketed by `match_id` into `match_buckets` buckets (0 disables bucketing).
    Joining them then runs as one task per bucket, without a shuffle. Tables that loads use for key
    lookups are hash-partitioned on the lookup key into `key_buckets` partitions.
    """

    match_buckets: int
    key_buckets: int = 16

    def __post_init__(self):
        if self.match_buckets < 0 or self.key_buckets < 1:
            raise ValueError(f"{self} has too few buckets")

    @classmethod
    def default(cls, spark: SparkSession) -> Layout:
        """Return a layout with one bucket per shuffle partition (per core in local mode) to preserve parallelism."""
        sc = spark.sparkContext
        is_local = sc.master.startswith("local")
        return cls(
            sc.defaultParallelism
            if is_local
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    @classmethod
    def stored_in(cls, folder: Folder) -> Layout | None:
        return (
            cls(**json.loads(folder.read_text(_LAYOUT_FILE)))
            if folder.exists(_LAYOUT_FILE)
            else None
        )

    def store_in(self, folder: Folder) -> None:
        folder.create_text(_LAYOUT_FILE, json.dumps(asdict(self)))

    def key_bucket(self, key_column: str) -> Column:
        """Return the hash partition ID for the value in `key_column`."""
        return expr(f"int(pmod(xxhash64(`{key_column}`), {self.key_buckets}))")

    def match_bucket(self, match_id: Column) -> Column:
        """Return the Spark bucket ID for `match_id`, or 0 if bucketing is disabled."""
        return pmod(F.hash(match_id), max(self.match_buckets, 1))
