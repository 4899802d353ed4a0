"""Tests that Spark SQL and external Parquet readers see consistent tables after successful and failed loads."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from scorebook.plans.load import LoadReport, load_files
from scorebook.plans.revisions import apply_revisions
from scorebook.tables import CORE_TABLES, INNINGS, LANDINGS
from scorebook.warehouse.database import Database
from scorebook.warehouse.folder import Folder
from scorebook.warehouse.layout import Layout
from scorebook.warehouse.warehouse import Warehouse
from tests.support.documents import (
    MATCH_TEXT,
    changed,
    create_landings_df,
    create_df,
    make_landing,
)
from tests.support.warehouses import InterruptedWarehouse

FIRST_VERSIONS = [
    make_landing(file_id, f"{file_id}.json", MATCH_TEXT) for file_id in range(20)
]
REVISION = [
    make_landing(
        99,
        "3.json",
        changed({"innings.0.overs": [], "info.players": {"North": ["Eve"]}}),
    )
]
LOADED = [20, 120, 4, 80, 0]
REVISED = [20, 116, 5, 77, 0]


def count_rows_by_name(spark) -> list[int]:
    return [
        spark.sql(f"SELECT count(*) FROM {table.name}").first()[0]
        for table in CORE_TABLES
    ]


def count_rows_by_location(warehouse: Warehouse) -> list[int]:
    return [
        pq.read_table(uri.removeprefix("file:")).num_rows
        for uri in warehouse.locations().values()
    ]


def test_readers_see_only_committed_loads_and_no_replaced_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, Layout(4))
    revision_df = create_df(spark, LANDINGS, REVISION)
    warehouse.create_tables()
    assert count_rows_by_name(spark) == count_rows_by_location(warehouse) == [0] * 5
    assert all(
        spark.table(table.name).dtypes == table.empty(spark).dtypes
        for table in CORE_TABLES
    )

    apply_revisions(create_df(spark, LANDINGS, FIRST_VERSIONS), warehouse)
    files_before = set((tmp_path / "innings").rglob("*.parquet"))
    with pytest.raises(RuntimeError, match="interrupted"):
        apply_revisions(
            revision_df, InterruptedWarehouse(spark, tmp_path, failing_load=2)
        )
    assert count_rows_by_name(spark) == count_rows_by_location(warehouse) == LOADED

    apply_revisions(revision_df, warehouse)
    assert count_rows_by_name(spark) == count_rows_by_location(warehouse) == REVISED
    assert duckdb.sql(
        f"SELECT count(innings_id) FROM '{tmp_path}/innings/**/*.parquet'"
    ).fetchall() == [(116,)]
    (replaced_file,) = files_before - set((tmp_path / "innings").rglob("*.parquet"))
    assert (tmp_path / "_replaced" / "3" / replaced_file.relative_to(tmp_path)).exists()
    assert warehouse.obsolete_paths(INNINGS) == [
        warehouse.folder.path("_replaced/3/innings")
    ]


@pytest.mark.parametrize("listings_are_cached", [True, False])
def test_views_in_another_session_reflect_later_loads(
    spark, tmp_path, monkeypatch, listings_are_cached
):
    monkeypatch.setattr(Database, "_caches_listings", lambda self: listings_are_cached)
    location = tmp_path / "it's [odd] {1}"
    reader_session = spark.newSession()
    Warehouse(spark, location).prepare()
    Warehouse(reader_session, location).register_views()
    assert count_rows_by_name(reader_session) == [0] * 5
    load_files(create_df(spark, LANDINGS, FIRST_VERSIONS), Warehouse(spark, location))
    assert count_rows_by_name(reader_session) == LOADED
    redelivered = [
        {**landing, "file_id": 50 + landing["file_id"]}
        for landing in FIRST_VERSIONS[:9]
    ]
    apply_revisions(
        create_df(spark, LANDINGS, redelivered + REVISION), Warehouse(spark, location)
    )
    assert count_rows_by_name(reader_session) == REVISED


def test_data_and_layout_persist_after_catalog_entries_are_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, Layout(3, key_buckets=2))
    load_files(create_landings_df(spark, {"a.json": MATCH_TEXT}), warehouse)
    warehouse.register_views()
    spark.sql(f"DROP DATABASE {warehouse.database.name} CASCADE")
    Warehouse(spark, tmp_path).register_views()
    assert count_rows_by_name(spark) == [1, 6, 4, 4, 0] and Warehouse(
        spark, tmp_path
    ).layout == Layout(3, 2)
    with pytest.raises(ValueError, match="copy it to change that"):
        Warehouse(spark, tmp_path, Layout(5))


@pytest.mark.parametrize(
    "failing_move", ["_replaced/2/innings", "innings/load_id=2", "0000000002.json"]
)
def test_next_writer_completes_interrupted_commit(
    spark, tmp_path, monkeypatch, failing_move
):
    warehouse = Warehouse(spark, tmp_path)
    revision_df = create_df(spark, LANDINGS, REVISION)
    original_rename = Folder.rename
    apply_revisions(create_df(spark, LANDINGS, FIRST_VERSIONS), warehouse)

    def failing_rename(self, name, new_name):
        if failing_move in new_name:
            raise OSError("stopped")
        original_rename(self, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", failing_rename)
        apply_revisions(revision_df, warehouse)
    assert apply_revisions(revision_df, Warehouse(spark, tmp_path)) == LoadReport(
        already_loaded=1
    )
    assert count_rows_by_location(warehouse) == REVISED
