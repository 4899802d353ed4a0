"""Stream the rows that loads append to a warehouse table, using a Parquet file source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from scorebook.tables import REPLACED_MATCHES, Table
from scorebook.warehouse.warehouse import Warehouse

REVISED_MATCHES_MESSAGE = "a load has replaced matches, which a stream cannot take back; start again from a compact copy"


def stream_loaded_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream the rows of all existing and future loads.

    Only complete loads are published to a table's folder, so their rows can be read immediately.
    A table without load records is streamed file by file. A load that revises matches raises an error.
    """
    if warehouse.is_plain(table):
        path = warehouse.folder.pattern(table.name)
        return (
            warehouse.spark.readStream.schema(table.ddl)
            .parquet(path)
            .select(*table.columns)
        )
    if warehouse.folder.exists(REPLACED_MATCHES.name):
        raise ValueError(REVISED_MATCHES_MESSAGE)

    def stream_table(table_name: str) -> DataFrame:
        pattern = f"{warehouse.folder.pattern(table_name)}/load_id=*"
        return warehouse.spark.readStream.schema(table.ddl).parquet(
            pattern, recursiveFileLookup=True
        )

    # A revision publishes its replaced matches first, so any micro-batch that would read its rows fails this assertion.
    # The partition id makes the condition nondeterministic, so Spark cannot push other filters below it.
    revision_guard = assert_true(
        spark_partition_id() < 0, REVISED_MATCHES_MESSAGE
    ).isNotNull()
    return stream_table(table.name).union(
        stream_table(REPLACED_MATCHES.name).where(revision_guard)
    )
