"""The cricket warehouse: five core Parquet tables and the load metadata stored alongside them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract,
    xxhash64,
)

from scorebook.operators.groups import broadcast_if_small
from scorebook.tables import (
    CORE_TABLES,
    MATCH_SOURCES,
    MATCHES,
    REJECTED_FILES,
    REJECTS,
    REPLACED_MATCHES,
    Table,
)
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.database import Database
from scorebook.warehouse.layout import CHUNK, KEY_BUCKET, MIXED_KEY_BUCKET, Layout
from scorebook.warehouse.store import StagedWrite, TableStore

# Maximum number of key hashes to broadcast for a lookup. With more keys, no partition would be pruned.
MAX_PROBE_KEYS = 1_000_000


class Warehouse(TableStore, CoreTables):
    """A warehouse at one storage location. A `layout` can be specified when creating a new one.

    Each table's directory holds exactly its current rows, so any Parquet reader can query it directly.
    """

    tables = (*CORE_TABLES, MATCH_SOURCES, REJECTS, REJECTED_FILES)

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ):
        super().__init__(spark, location)
        self._wanted_layout = layout or Layout.default(spark)
        self._stored_layout = None
        if layout and layout != self.layout:
            raise ValueError(
                f"{self.folder.uri} has {self.layout}; copy it to change that"
            )

    @property
    def layout(self) -> Layout:
        self._stored_layout = self._stored_layout or Layout.stored_in(self.folder)
        return self._stored_layout or self._wanted_layout

    @property
    def database(self) -> Database:
        return Database(self.spark, self.folder, self.layout.match_buckets)

    def create_tables(self) -> None:
        """Create any missing core tables and register all five as Spark SQL views."""
        self.prepare()
        self.register_views()

    def prepare(self) -> int:
        """Create any missing core tables, raising on failure, and return the ID of the last completed load."""
        self._fix_layout()
        self.create(CORE_TABLES)
        return self.last_load().get("load_id", 0)

    def register_views(self) -> None:
        """Register each core table as a view without modifying it. The views pick up later loads automatically."""
        for table in CORE_TABLES:
            if self._has_loads(table):
                self.database.create_view(table)
            else:
                self.read(table).createOrReplaceTempView(table.name)

    def locations(self) -> dict[str, str]:
        """Return the Parquet directory of each core table, for readers outside Spark."""
        return {table.name: self.folder.path(table.name) for table in CORE_TABLES}

    def read(self, table: Table) -> DataFrame:
        """Return a table's current rows. Bucketed tables are read via the catalog so Spark can use their bucketing."""
        if self.database.is_bucketed(table) and self._has_loads(table):
            return self.spark.table(self.database.register(table))
        return super().read(table)

    def rows_for(self, table: Table, keys_df: DataFrame, most_keys: int) -> DataFrame:
        """Prefilter the table with a semi-join on key bucket and hash, which enables dynamic partition pruning."""
        key = table.looked_up_by
        buckets = [
            self.layout.key_bucket(key),
            *([lit(MIXED_KEY_BUCKET)] if _uses_mixed_key_bucket(table) else []),
        ]
        if most_keys * len(buckets) > MAX_PROBE_KEYS or not self._has_loads(table):
            return self.read(table)
        key_hash = xxhash64(key).alias("_key_hash")
        # Drop null keys. This must be a comparison: dynamic partition pruning needs a selective filter on this side.
        probe_df = keys_df.where(col(key) >= "").select(
            explode(array(*buckets)).alias(KEY_BUCKET), key_hash
        )
        stored_df = self.read_with_load_id(table).select("*", key_hash)
        return stored_df.join(
            broadcast(probe_df), probe_df.columns, "left_semi"
        ).select(*table.columns)

    def append(
        self,
        table_data: Mapping[Table, DataFrame],
        based_on: int | None = None,
        **metadata: Any,
    ) -> None:
        """Append rows in one load, publishing `matches` last so that no match is visible before its child rows.

        All existing rows for the matches in `table_data[REPLACED_MATCHES]` are deleted. Only the files
        containing those rows are rewritten, as part of this load.

        If the rows were derived from the current tables, pass the load ID from `prepare` as `based_on`.
        The append is rejected if another load has completed since, because it could introduce duplicates.
        """
        self._fix_layout()
        self.finish_last_load()
        table_data, rewritten_files = dict(table_data), []
        if REPLACED_MATCHES in table_data:
            replaced_ids = broadcast_if_small(
                table_data[REPLACED_MATCHES].select("match_id")
            )
            for table, files in self._files_holding(replaced_ids).items():
                stored_df = self.spark.read.schema(table.ddl).parquet(
                    *map(self.folder.pattern, files)
                )
                retained_df = stored_df.join(replaced_ids, "match_id", "left_anti")
                table_data[table] = (
                    table.conform(table_data[table]).unionByName(retained_df)
                    if table in table_data
                    else retained_df
                )
                rewritten_files += files
        ordered_dfs = {
            table: table_data[table] for table in _sort_for_publishing(table_data)
        }
        self._load(
            ordered_dfs, metadata, rewritten_files=rewritten_files, based_on=based_on
        )

    def append_chunks(
        self,
        table_dfs: Mapping[Table, DataFrame],
        chunks: Sequence[str],
        based_on: int | None,
        **metadata: Any,
    ) -> Iterator[int]:
        """Append each `CHUNK` as a separate load, in order, and yield the chunk's index once it is complete.

        One job per table stages the files for all chunks, so each load costs only a few renames. A load
        records its name from `chunks` under the `chunk` metadata key. Empty chunks create no load.
        """
        self._fix_layout()
        with self.drafting() as staging_dir:
            self._side_by_side(self._write_chunks, table_dfs, staging_dir)
            for index, chunk in enumerate(chunks):
                paths = {
                    table: f"{staging_dir}/{table.name}/{CHUNK}={index}"
                    for table in _sort_for_publishing(table_dfs)
                }
                if staged_writes := {
                    table: StagedWrite(path)
                    for table, path in paths.items()
                    if self.folder.exists(path)
                }:
                    based_on = self._load(
                        staged_writes, {**metadata, CHUNK: chunk}, based_on=based_on
                    )
                yield index

    def highest_innings_id(self) -> int:
        """Return the `innings_id` high-water mark. Loads record it, so only imported tables need a scan."""
        high_water_mark = self.last_load().get("highest_innings_id")
        if high_water_mark is not None:
            return high_water_mark
        return (
            self.deliveries.selectExpr("coalesce(max(innings_id), 0)").first()[0]
            if self.last_load()
            else 0
        )

    def import_tables(
        self, source: CoreTables, tables: Iterable[Table] | None = None
    ) -> None:
        """Copy the current rows of `source`, unchanged, into a new warehouse.

        Importing from another warehouse compacts the small files of many loads into a few large ones.
        """
        self.require_unused()
        self.append({table: source.read(table) for table in tables or source.tables})

    def require_unused(self) -> None:
        """Raise if the warehouse has any completed load, so that a copy is never mixed with existing rows."""
        self.finish_last_load()
        if self.last_load():
            raise ValueError(f"{self.folder.uri} already holds data")

    def _fix_layout(self) -> None:
        if self.layout is not self._stored_layout:
            self.layout.store_in(self.folder)

    def _has_loads(self, table: Table) -> bool:
        return self.folder.exists(table.name) and not self.is_plain(table)

    def _files_holding(self, matches: DataFrame) -> dict[Table, list[str]]:
        """Return the files containing rows for these matches, grouped by table with `matches` first.

        Only `match_id` is read, and bucketed tables are scanned only in the buckets these matches hash to.
        """
        tables = {
            table.name: table
            for table in self.tables
            if "match_id" in table.columns and self._has_loads(table)
        }
        if not tables:
            return {}
        reader = self.spark.read.option("recursiveFileLookup", True).schema(
            "match_id string"
        )
        scan_df = reader.parquet(*map(self.folder.pattern, tables)).where(
            self.database.may_hold(MATCHES, matches)
        )
        paths_df = (
            scan_df.select("match_id", "_metadata.file_path")
            .join(matches, "match_id", "left_semi")
            .drop("match_id")
        )
        relative_path = regexp_extract("file_path", r".*/(\w+/load_id=.*)", 1).alias(
            "name"
        )
        paths = [
            row.name for row in paths_df.distinct().select(relative_path).collect()
        ]
        files_by_table = {
            table: [path for path in paths if path.startswith(f"{table.name}/")]
            for table in tables.values()
        }
        return {table: files for table, files in files_by_table.items() if files}

    def _as_stored(self, table: Table) -> Table:
        if not table.looked_up_by:
            return table
        return replace(
            table,
            columns={**table.columns, KEY_BUCKET: "int"},
            partitioned_by=(KEY_BUCKET,),
        )

    def _write(self, table: Table, df: DataFrame, path: str) -> None:
        if self.database.is_bucketed(table):
            return self.database.write_buckets(table, table.conform(df), path)
        if table.looked_up_by:
            df = df.withColumn(
                KEY_BUCKET, self.layout.key_bucket(table.looked_up_by)
            ).hint("rebalance", KEY_BUCKET)
        return super()._write(self._as_stored(table), df, path)

    def _write_chunks(self, table: Table, df: DataFrame, path: str) -> None:
        """Like `_write`, but with one directory per chunk. Repartition by chunk to spread the work across cores."""
        stored_table = self._as_stored(table)
        if _uses_mixed_key_bucket(table):
            df = df.withColumn(KEY_BUCKET, lit(MIXED_KEY_BUCKET))
        elif table.looked_up_by:
            df = df.withColumn(KEY_BUCKET, self.layout.key_bucket(table.looked_up_by))
        df = replace(
            stored_table, columns={**stored_table.columns, CHUNK: "int"}
        ).conform(df)
        repartitioned_df = df.repartitionById(
            self.spark.sparkContext.defaultParallelism, col(CHUNK)
        )
        writer = repartitioned_df.write.partitionBy(CHUNK, *stored_table.partitioned_by)
        if self.database.is_bucketed(table):
            return self.database.save_buckets(table, writer, path)
        return writer.parquet(path)

    def _publish(self, load_id: int) -> None:
        super()._publish(load_id)
        for table in CORE_TABLES:
            self.database.refresh(table)


def _uses_mixed_key_bucket(table: Table) -> bool:
    """Return whether chunked writes put all of the table's rows in the mixed key bucket.

    Chunks align with the `file_name` partitions. Any other key would produce a tiny file per chunk and partition.
    """
    return table.looked_up_by not in (None, "file_name")


def _sort_for_publishing(tables: Iterable[Table]) -> list[Table]:
    return sorted(
        tables,
        key=lambda table: (
            table is not REPLACED_MATCHES,
            table is MATCHES,
            len(table.foreign_keys),
        ),
    )
