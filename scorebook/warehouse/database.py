"""A per-warehouse database in Spark's session catalog. No metastore or server is required.

All tables are external, so dropping a table or the whole database does not delete the warehouse's files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, regexp_extract

from scorebook.tables import Table
from scorebook.warehouse.folder import Folder

# Disables glob expansion of a table's path. Only safe with a single path: with several, Spark would duplicate files.
_LITERAL_PATH = {"__globPaths__": "false"}
# Captures the bucket ID that Spark embeds in the name of a bucketed file.
_BUCKET_ID_PATTERN = r"_(\d+)\."


class Database:
    """Catalog entries for the warehouse in `folder`. `buckets` is the number of buckets per bucketed table."""

    def __init__(self, spark: SparkSession, folder: Folder, buckets: int):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        self.name = (
            "scorebook_"
            + hashlib.sha256(f"{folder.uri} {buckets}".encode()).hexdigest()[:12]
        )

    def is_bucketed(self, table: Table) -> bool:
        return bool(table.bucketed_by and self.buckets)

    def register(self, table: Table) -> str:
        """Register or refresh the table, exposing only its declared columns, and return its qualified name."""
        qualified_name = f"{self.name}.{table.name}"
        if not self.refresh(table):
            self._create()
            # Recursive lookup stops Spark from inferring a partition column from the per-load folders.
            options = {
                **_LITERAL_PATH,
                "recursiveFileLookup": "true",
                "path": self.folder.path(table.name),
            }
            options_sql = ", ".join(
                f"'{key}' = {_quote_sql_string(value)}"
                for key, value in options.items()
            )
            bucket_clause = (
                f"CLUSTERED BY ({table.bucketed_by}) INTO {self.buckets} BUCKETS"
            )
            storage_clause = f"USING parquet OPTIONS ({options_sql}) {bucket_clause if self.is_bucketed(table) else ''}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.ddl}) {storage_clause}"
            )
        return qualified_name

    def refresh(self, table: Table) -> bool:
        """Invalidate this session's cached file listing for the table. Return False if it is not registered."""
        qualified_name = f"{self.name}.{table.name}"
        is_registered = self.spark.catalog.tableExists(qualified_name)
        if is_registered and self._caches_listings():
            self.spark.catalog.refreshTable(qualified_name)
        return is_registered

    def create_view(self, table: Table) -> None:
        """Create a temporary view under the table's unqualified name that reflects each load once it is published.

        By default, Spark caches a catalog table's file listing per session and would miss loads from other
        sessions. Unless that cache is disabled, the view reads the folder directly, without bucketing.
        """
        source = self.register(table)
        if self._caches_listings():
            source = f"parquet.`{self.folder.pattern(table.name).replace('`', '``')}`"
        columns = ", ".join(f"`{name}`" for name in table.columns)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS SELECT {columns} FROM {source}"
        )

    def write_buckets(self, table: Table, df: DataFrame, path: str) -> None:
        """Write `df` to a new folder as bucketed files.

        Rebalancing by bucket coalesces small buckets into one task and splits skewed buckets across tasks.
        """
        rebalanced = (
            df.withColumn("_bucket", self._bucket(table))
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        self.save_buckets(table, rebalanced.write, path)

    def save_buckets(self, table: Table, writer: DataFrameWriter, path: str) -> None:
        """Save the output of `writer` as bucketed files. Bucketing requires `saveAsTable`, so use a temporary table."""
        self._create()
        writer = writer.bucketBy(self.buckets, table.bucketed_by)
        temp_table = f"{self.name}.draft_{uuid.uuid4().hex}"
        (writer.sortBy(table.sorted_by) if table.sorted_by else writer).saveAsTable(
            temp_table, "parquet", path=path, **_LITERAL_PATH
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def may_hold(self, table: Table, keys: DataFrame) -> Column:
        """Build a bucket pruning predicate, so that scans never open files that cannot contain any of the `keys`.

        Unbucketed files always pass. At most one ID per bucket is collected to the driver, regardless of key count.
        """
        if not self.is_bucketed(table):
            return lit(True)
        target_buckets = keys.select(collect_set(self._bucket(table))).first()[0]
        if len(target_buckets) == self.buckets:
            # Spark re-evaluates the file name predicate for every row, which is wasted work if nothing can be pruned.
            return lit(True)
        bucket_id = regexp_extract(
            "_metadata.file_name", _BUCKET_ID_PATTERN, 1
        ).try_cast("int")
        return bucket_id.isNull() | bucket_id.isin(target_buckets)

    def _bucket(self, table: Table) -> Column:
        return pmod(F.hash(table.bucketed_by), self.buckets)

    def _caches_listings(self) -> bool:
        return self.spark.conf.get("spark.sql.filesourceTableRelationCacheSize") != "0"

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(self.folder.path('_database'))}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
