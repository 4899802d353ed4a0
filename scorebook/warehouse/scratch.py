"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorebook.warehouse.folder import Folder, escape_glob

CHECKPOINT_DIR_CONFIG = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scorebook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_location(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it recursively on exit."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary(label) as path:
        yield path


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back.

    Unlike a checkpoint, this allows downstream column pruning and gives join planning accurate size statistics.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield `rows` materialized as Parquet in a temporary location that is deleted on exit."""
    with temporary_location(rows.sparkSession, label) as path:
        yield materialize_to_parquet(rows, path)
