"""Access to the five core warehouse tables through properties, temporary views and SQL."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from scorebook.tables import (
    CORE_TABLES,
    INNINGS,
    MATCH_PLAYERS,
    MATCHES,
    OFFICIALS,
    PLAYERS,
    Table,
)


class CoreTables(ABC):
    """Base class for sources of the five core tables, such as a warehouse or a warehouse export."""

    spark: SparkSession
    tables: tuple[Table, ...] = CORE_TABLES

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""

    def rows_for(
        self, table: Table, lookup_keys: DataFrame, most_keys: int
    ) -> DataFrame:
        """Return a superset of the rows whose `looked_up_by` value appears in `lookup_keys`.

        `most_keys` is an upper bound on the number of lookup keys.
        """
        return self.read(table)

    def name_of(self, table: Table) -> str:
        """Return the table's name in this source."""
        return table.name

    @property
    def matches(self) -> DataFrame:
        return self.read(MATCHES)

    @property
    def deliveries(self) -> DataFrame:
        """The `innings` table, which has one row per delivery."""
        return self.read(INNINGS)

    @property
    def players(self) -> DataFrame:
        return self.read(PLAYERS)

    @property
    def match_players(self) -> DataFrame:
        return self.read(MATCH_PLAYERS)

    @property
    def officials(self) -> DataFrame:
        return self.read(OFFICIALS)

    def register_views(self) -> None:
        """Register the current snapshot of each core table as a temporary view of the same name."""
        for table in CORE_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against matches, innings, players, match_players and officials."""
        self.register_views()
        return self.spark.sql(query)
