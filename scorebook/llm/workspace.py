"""Utilities for multi-step jobs: staging intermediate tables and distributing this package to the executors."""

from __future__ import annotations

import io
import itertools
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from weakref import WeakSet

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from scorebook.operators.groups import aggregate, skew_aware_join
from scorebook.warehouse.folder import Folder
from scorebook.warehouse.scratch import (
    get_checkpoint_dir,
    temporary_location,
    materialize_to_parquet,
)

# Writes a DataFrame to shared storage and returns a DataFrame that reads it back.
Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33

_contexts_with_package: WeakSet = WeakSet()
_package_lock = threading.Lock()


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function that stages intermediate tables, which survive executor loss and are deleted on exit.

    Inside the context, Spark deletes a step's shuffle files as soon as its output is written, so a job
    only needs enough local disk for its largest step rather than for all steps combined.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_location(spark, label) as staging_dir:
            table_ids = itertools.count()
            yield lambda df: materialize_to_parquet(
                df, f"{staging_dir}/{next(table_ids)}"
            )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the checkpoint directory so that it stays readable after workspace cleanup."""
    return materialize_to_parquet(
        df, f"{get_checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    )


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str, stage: Stage
) -> DataFrame:
    """Add a zero-based row index using a distributed sort on `order_by`. Only partition sizes are collected."""
    sorted_df = stage(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    return sorted_df.withColumn(
        index_col, get(lit(offsets), partition_id) + col(index_col) % (1 << _ROW_BITS)
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int, stage: Stage
) -> DataFrame:
    """Return the top `n` rows per key with a 1-based `place`. Unlike a window, a sort spreads hot keys across tasks."""
    indexed_df = numbered(df, [key, *order_by], "place", stage)
    joined_df = skew_aware_join(
        indexed_df,
        stage(aggregate(indexed_df, [key], first_place=F.min("place"))),
        [key],
    )
    return joined_df.selectExpr(*df.columns, "place - first_place + 1 AS place").where(
        col("place") <= n
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers as a zip, so that it need not be installed on the executors."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            root = resources.files(__package__.partition(".")[0])
            folders = [(root, root.name)]
            for folder, prefix in folders:
                for entry in folder.iterdir():
                    if entry.is_dir():
                        folders.append((entry, f"{prefix}/{entry.name}"))
                    elif entry.name.endswith(".py"):
                        archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
        archive_name = f"library-{uuid.uuid4().hex}.zip"
        checkpoint_dir.create(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(checkpoint_dir.path(archive_name))
        _contexts_with_package.add(spark.sparkContext)
