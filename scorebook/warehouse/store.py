"""Parquet tables built from numbered loads. Each load is staged and published only once fully written.

    <location>/_drafts/7/<table>/                  staging directory for load 7
    <location>/<table>/load_id=7/                  the same directory, once all tables in the load are written
    <location>/_replaced/7/<table>/                old files that load 7 rewrote
    <location>/_loads/0000000007.json              marker for load 7 (.pending, then .ready, then .json)

A table's directory therefore never holds rows from an in-progress or aborted write, and a retry is
simply the next load. Files are never modified or deleted. Any number of concurrent readers is supported.
If writers overlap, the superseded one fails with `LoadConflict` and publishes no rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scorebook.tables import Table
from scorebook.warehouse.folder import Folder

# Path of a load's marker file, formatted with the load ID and state.
LOAD_MARKER_TEMPLATE = "_loads/{:010d}.{}"
PENDING, READY, COMPLETE = STATES = ("pending", "ready", "json")


class LoadConflict(RuntimeError):
    """A concurrent writer conflicted with this load. Nothing was committed, so the load is safe to retry."""


@dataclass(frozen=True)
class StagedWrite:
    """Data staged in its table's layout under a `TableStore.drafting` directory, for a load to move into place."""

    name: str


class TableStore:
    """Reads and writes the tables under one storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._started = 0
        self._with_loads: set[str] = set()

    def create(self, tables: Iterable[Table]) -> None:
        """Create each missing table as an empty Parquet file with its schema. Existing tables are left unchanged."""
        self.finish_last_load()
        for table in tables:
            if not (
                self.folder.exists(f"{table.name}/load_id=0")
                or self.folder.last_name(f"{table.name}/*")
            ):
                staging_dir = f"_drafts/{uuid.uuid4().hex}"
                self.folder.create_parquet(
                    f"{staging_dir}/{self._empty_file(table)}",
                    table.arrow_schema.empty_table(),
                )
                self.folder.rename(staging_dir, f"{table.name}/load_id=0")

    def read(self, table: Table) -> DataFrame:
        """Return the rows of all completed loads, or an empty DataFrame if the table was never written."""
        return self.read_with_load_id(table).select(*table.columns)

    def read_with_load_id(self, table: Table) -> DataFrame:
        """Like `read`, but include the ID of the load that wrote each row."""
        if not self.folder.exists(table.name):
            return table.empty(self.spark).selectExpr("*", "0L AS load_id")
        path = self.folder.pattern(table.name)
        if self.is_plain(table):
            return table.conform(
                self.spark.read.schema(table.ddl).parquet(path)
            ).selectExpr("*", "0L AS load_id")
        last_load = self.last_load()
        df = self.spark.read.schema(
            f"{self._as_stored(table).ddl}, load_id bigint"
        ).parquet(path)
        return df.where(
            f"load_id BETWEEN {last_load.get('first_load_id', 0)} AND {last_load.get('load_id', 0)}"
        )

    def last_load(self) -> dict[str, Any]:
        """Return the ID and metadata of the last completed load, or an empty dict if there is none."""
        markers = (
            LOAD_MARKER_TEMPLATE.format(load_id, COMPLETE)
            for load_id in range(self._last_started_load(), 0, -1)
        )
        last_marker = next(filter(self.folder.exists, markers), None)
        return json.loads(self.folder.read_text(last_marker)) if last_marker else {}

    def is_plain(self, table: Table) -> bool:
        """Return whether the table has data, in any layout, but none from a load. Such tables are read-only here."""
        if table.name in self._with_loads:
            return False
        if self.folder.exists(f"{table.name}/load_id=0") or self.folder.last_name(
            f"{table.name}/load_id=*"
        ):
            self._with_loads.add(table.name)
            return False
        return self.folder.last_name(f"{table.name}/[^_.]*") is not None

    @contextmanager
    def drafting(self) -> Iterator[str]:
        """Yield the relative path of a new staging directory. Anything not moved by a load is deleted on exit."""
        with self.folder.temporary("_drafts/ahead") as path:
            yield path.removeprefix(f"{self.folder.uri}/")

    def append(
        self, table_data: Mapping[Table, DataFrame | StagedWrite], **metadata: Any
    ) -> None:
        """Append to several tables in one load, published in the given order. `metadata` is saved for `last_load`."""
        self._load(table_data, metadata)

    def replace(self, table_dfs: Mapping[Table, DataFrame], **metadata: Any) -> None:
        """Like `append`, but subsequent reads exclude all earlier loads at this location."""
        self._load(table_dfs, metadata, is_fresh_start=True)

    def finish_last_load(self) -> None:
        """Finish publishing a load whose writer stopped after staging all of its data."""
        if self.folder.exists(
            LOAD_MARKER_TEMPLATE.format(self._last_started_load(), READY)
        ):
            self._publish(self._started)

    def obsolete_paths(self, table: Table) -> list[str]:
        """List directories of replaced data and aborted loads, which can be deleted once older readers finish."""
        last_load = self.last_load()
        published_ids = sorted(
            int(name.partition("=")[2])
            for name in self.folder.names(f"{table.name}/load_id=*")
        )
        pending_ids = (
            int(name.partition(".")[0])
            for name in self.folder.names(f"_loads/*.{PENDING}")
        )
        relative_paths = [
            *(
                f"{table.name}/load_id={load_id}"
                for load_id in published_ids
                if load_id < last_load.get("first_load_id", 0)
            ),
            *(
                f"_drafts/{load_id}/{table.name}"
                for load_id in pending_ids
                if load_id < last_load.get("load_id", 0)
            ),
            *(
                f"_replaced/{load_id}/{table.name}"
                for load_id in self.folder.names("_replaced/*")
            ),
        ]
        return [
            self.folder.path(path)
            for path in relative_paths
            if self.folder.exists(path)
        ]

    def _as_stored(self, table: Table) -> Table:
        """Return the table definition, including any columns used only for physical layout."""
        return table

    def _empty_file(self, table: Table) -> str:
        """Return a file path that matches the table's partitioning and, if it is bucketed, maps to bucket 0."""
        return (
            "".join(f"{column}=0/" for column in self._as_stored(table).partitioned_by)
            + "part-empty_00000.parquet"
        )

    def _last_started_load(self) -> int:
        """Return the last started load's ID. IDs are contiguous, so markers are listed once and then probed by ID."""
        self._started = self._started or int(
            (self.folder.last_name("_loads/[0-9]*") or "0").partition(".")[0]
        )
        while any(
            self.folder.exists(LOAD_MARKER_TEMPLATE.format(self._started + 1, state))
            for state in STATES
        ):
            self._started += 1
        return self._started

    def _load(
        self,
        table_data: Mapping[Table, DataFrame | StagedWrite],
        metadata: Mapping[str, Any],
        is_fresh_start: bool = False,
        rewritten_files: Sequence[str] = (),
        based_on: int | None = None,
    ) -> int:
        for table in table_data:
            # Spark would ignore the existing files once partition directories were added next to them.
            if self.is_plain(table):
                raise ValueError(
                    f"{table.name} holds files that no load wrote; append to them as plain tables"
                )
        self.finish_last_load()
        self._require_no_load_since(based_on)
        load_id = self._last_started_load() + 1
        manifest = {
            **metadata,
            "load_id": load_id,
            "first_load_id": (
                load_id if is_fresh_start else self.last_load().get("first_load_id", 0)
            ),
            "tables": [table.name for table in table_data],
            "rewritten_files": rewritten_files,
        }
        self.folder.create_text(
            LOAD_MARKER_TEMPLATE.format(load_id, PENDING), json.dumps(manifest)
        )
        self._write_all(table_data, load_id)
        if self._last_started_load() != load_id:
            raise LoadConflict(f"another writer has taken over {self.folder.uri}")
        self._require_no_load_since(based_on)
        self.folder.rename(
            LOAD_MARKER_TEMPLATE.format(load_id, PENDING),
            LOAD_MARKER_TEMPLATE.format(load_id, READY),
        )
        self._publish(load_id)
        return load_id

    def _require_no_load_since(self, based_on: int | None) -> None:
        """Raise `LoadConflict` if a load was committed after `based_on`. Loads that were left pending are ignored."""
        later_ids = (
            ()
            if based_on is None
            else range(based_on + 1, self._last_started_load() + 1)
        )
        if any(
            self.folder.exists(LOAD_MARKER_TEMPLATE.format(load_id, state))
            for load_id in later_ids
            for state in (READY, COMPLETE)
        ):
            raise LoadConflict(
                f"another writer has added to {self.folder.uri} since load {based_on}"
            )

    def _write_all(
        self, table_data: Mapping[Table, DataFrame | StagedWrite], load_id: int
    ) -> None:
        unstaged_dfs = {
            table: data
            for table, data in table_data.items()
            if not isinstance(data, StagedWrite)
        }
        self._side_by_side(self._write, unstaged_dfs, f"_drafts/{load_id}")
        for table, data in table_data.items():
            if isinstance(data, StagedWrite):
                self.folder.rename(data.name, f"_drafts/{load_id}/{table.name}")

    def _side_by_side(
        self,
        write_fn: Callable[[Table, DataFrame, str], None],
        table_dfs: Mapping[Table, DataFrame],
        parent_dir: str,
    ) -> None:
        """Write all tables concurrently so that small tables do not leave the cluster idle."""
        with ThreadPoolExecutor() as pool:
            futures = []
            for table, df in table_dfs.items():
                path = self.folder.path(f"{parent_dir}/{table.name}")
                futures.append(
                    pool.submit(
                        inheritable_thread_target(self.spark)(write_fn), table, df, path
                    )
                )
            for future in futures:
                future.result()

    def _write(self, table: Table, df: DataFrame, path: str) -> None:
        table.in_order(table.conform(df)).write.parquet(
            path, partitionBy=table.partitioned_by or None
        )

    def _publish(self, load_id: int) -> None:
        """Move old files out before moving new ones in, so readers never see duplicates. Skip completed moves."""
        manifest = json.loads(
            self.folder.read_text(LOAD_MARKER_TEMPLATE.format(load_id, READY))
        )
        moves = {
            path: f"_replaced/{load_id}/{path}" for path in manifest["rewritten_files"]
        }
        moves |= {
            f"_drafts/{load_id}/{name}": f"{name}/load_id={load_id}"
            for name in manifest["tables"]
        }
        for source_path, target_path in moves.items():
            if not self.folder.exists(target_path):
                self.folder.rename(source_path, target_path)
        self.folder.rename(
            LOAD_MARKER_TEMPLATE.format(load_id, READY),
            LOAD_MARKER_TEMPLATE.format(load_id, COMPLETE),
        )
