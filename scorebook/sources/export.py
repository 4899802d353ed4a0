"""Read a data folder of exported warehouse tables and raw inputs, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.loads import stream_loaded_rows
from scorebook.tables import ARCHIVES, CORE_TABLES, LANDINGS, MATCHES, Table
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.folder import Folder, escape_glob
from scorebook.warehouse.warehouse import Warehouse


class DataFolder(CoreTables):
    """Reads each table from a Parquet file or folder using its declared schema."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._pattern = escape_glob(self.location)

    def name_of(self, table: Table) -> str:
        """Return the table's file stem. Core tables get a `stored_` prefix to distinguish them from raw inputs."""
        return f"stored_{table.name}" if table in CORE_TABLES else table.name

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self._pattern}/{self.name_of(table)}.parquet"
        )

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that also picks up newly added Parquet files."""
        name = f"{self.name_of(table)}.parquet"
        if not Folder(self.spark, self.location).exists(name):
            raise FileNotFoundError(f"{self.location} has no {name}")
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file when its path is a glob pattern.
        return reader.parquet(f"{self._pattern}/{{{name}}}")

    @property
    def landings(self) -> DataFrame:
        return self.read(LANDINGS)

    @property
    def archives(self) -> DataFrame:
        return self.read(ARCHIVES)


def open_tables(spark: SparkSession, location: str) -> CoreTables:
    """Open the five core tables at `location`, which may be a warehouse or a data folder."""
    warehouse = Warehouse(spark, location)
    return (
        warehouse
        if warehouse.folder.exists(MATCHES.name)
        else DataFolder(spark, location)
    )


def open_stream(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Open a table in a warehouse or data folder as a streaming DataFrame."""
    tables = open_tables(spark, location)
    return (
        stream_loaded_rows(tables, table)
        if isinstance(tables, Warehouse)
        else tables.read_stream(table)
    )
