"""Stream a folder's file versions through a manifest table.

Spark's file stream source processes each path only once, and skips empty files and certain names.
The stream therefore reads a manifest instead of the folder. Each poll of the folder appends the new
and modified files to the manifest, written as one Parquet file per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, regexp_extract

from scorebook.operators.groups import first_per_group
from scorebook.sources.folder import LISTING
from scorebook.tables import Table
from scorebook.warehouse.scratch import staged
from scorebook.warehouse.store import TableStore


class Manifest(TableStore):
    """Stores the file versions discovered by polling, in batches of up to `batch_size` files."""

    def __init__(self, spark: SparkSession, location: str, batch_size: int):
        if batch_size < 1:
            raise ValueError(f"a batch must hold a file or more, not {batch_size}")
        super().__init__(spark, location)
        self.batch_size = batch_size

    def add_new_versions(self, listing: DataFrame, *order_by: Column) -> None:
        """Append new files and those whose timestamp or size differs from their latest entry, sorted by `order_by`."""
        latest_versions = first_per_group(
            self.read_with_load_id(LISTING), ["file_name"], [desc("load_id")]
        )
        with staged(
            listing.join(latest_versions, list(LISTING.columns), "left_anti"),
            "versions",
        ) as changed_files:
            if not changed_files.isEmpty():
                self.append({LISTING: changed_files.orderBy(*order_by, "file_name")})

    def stream(self, batches_per_trigger: int = 1) -> DataFrame:
        """Stream each file version once, with its `poll` and `batch`, earliest polls first."""
        reader = self.spark.readStream.schema(LISTING.ddl).option(
            "maxFilesPerTrigger", batches_per_trigger
        )
        poll_id = regexp_extract("_metadata.file_path", r".*/load_id=(\d+)/", 1).cast(
            "bigint"
        )
        versions = reader.parquet(f"{self.folder.pattern(LISTING.name)}/load_id=*")
        return versions.select(
            "*", poll_id.alias("poll"), col("_metadata.file_name").alias("batch")
        )

    def _write(self, table: Table, df: DataFrame, path: str) -> None:
        table.conform(df).write.option("maxRecordsPerFile", self.batch_size).parquet(
            path
        )
