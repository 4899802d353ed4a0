"""Externally written Parquet tables, appended to in place so that existing readers see the new rows."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorebook.tables import CORE_TABLES, MATCH_SOURCES, MATCHES, REJECTED_FILES, Table
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.folder import Folder, escape_glob


class PlainTables(CoreTables):
    """One Parquet directory per table, with no load markers. Existing files are never moved or rewritten.

    Without load markers an append is not atomic, so `matches` is written last and child rows are
    written only for matches that have none yet. A reader that starts from `matches` never sees a
    partial match, and an interrupted append can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        if self.folder.last_name(f"{MATCHES.name}/load_id=*"):
            raise ValueError(
                f"{self.folder.uri} is a warehouse with load records, not a set of plain tables"
            )

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            return table.empty(self.spark)
        return table.conform(self._as_stored(table))

    def has(self, table: Table) -> bool:
        return self.folder.last_name(f"{table.name}/[^_.]*") is not None

    def prepare(self) -> None:
        """Create any missing core tables."""
        self.append(
            {
                table: table.empty(self.spark)
                for table in CORE_TABLES
                if not self.has(table)
            }
        )

    def highest_innings_id(self) -> int:
        return self.deliveries.selectExpr("coalesce(max(innings_id), 0)").first()[0]

    def append(self, table_dfs: Mapping[Table, DataFrame], **_metadata: Any) -> None:
        """Append rows using each table's existing schema and partitioning. Metadata and file versions are ignored."""
        target_tables = table_dfs.keys() - {MATCH_SOURCES, REJECTED_FILES}
        for table in sorted(
            target_tables, key=lambda table: (table is MATCHES, table.name)
        ):
            new_df = table.in_order(table.conform(table_dfs[table]))
            if self.has(table):
                if MATCHES in table.foreign_keys.values():
                    incoming_ids = table_dfs.get(MATCHES, new_df).select("match_id")
                    existing_ids = (
                        self.read(table)
                        .select("match_id")
                        .distinct()
                        .join(incoming_ids, "match_id", "left_semi")
                    )
                    new_df = (
                        new_df
                        if existing_ids.isEmpty()
                        else new_df.join(existing_ids, "match_id", "left_anti")
                    )
                stored_df = self._as_stored(table)
                new_df = new_df.unionByName(
                    stored_df.drop(*table.columns).limit(0), allowMissingColumns=True
                )
                new_df = new_df.select(
                    [col(name).cast(dtype) for name, dtype in stored_df.dtypes]
                )
            new_df.write.parquet(
                self.folder.path(table.name),
                "append",
                self._partition_columns(table) or None,
            )

    def _as_stored(self, table: Table) -> DataFrame:
        return self.spark.read.parquet(self.folder.pattern(table.name))

    def _partition_columns(self, table: Table) -> list[str]:
        columns, path = [], table.name
        while partition_dir := self.folder.last_name(f"{path}/*=*"):
            columns.append(partition_dir.partition("=")[0])
            path += f"/{escape_glob(partition_dir)}"
        return columns
