"""Tests for table creation, atomic loads and shared scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from scorebook.plans import queries
from scorebook.plans.contents import table_sizes
from scorebook.tables import CORE_TABLES, Table
from scorebook.warehouse import scratch
from scorebook.warehouse.folder import Folder
from scorebook.warehouse.store import TableStore
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_rows_equal, read_table_rows

LEFT = Table("left", {"id": "bigint"})
RIGHT = Table("right", {"id": "bigint"})


def test_create_tables_writes_empty_parquet_with_expected_schema(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create_tables()
    for table in CORE_TABLES:
        table_df = spark.read.parquet(str(tmp_path / table.name)).drop(
            "load_id", "key_bucket"
        )
        assert (
            table_df.dtypes
            == spark.read.parquet(f"{sample_dir}/stored_{table.name}.parquet").dtypes
        )
    assert_rows_equal(table_sizes(warehouse).select("row_count"), [(0,)] * 5)


def test_create_tables_preserves_existing_rows(spark, odd_dir):
    stored = {
        table.name: read_table_rows(odd_dir, f"stored_{table.name}")
        for table in CORE_TABLES
    }
    expected = [
        (name, ",".join(rows[0]), 0 if name == "officials" else len(rows))
        for name, rows in stored.items()
    ]
    assert_rows_equal(queries.create_tables(spark, odd_dir), expected)


def test_create_tables_raises_when_table_path_is_a_file(spark, tmp_path):
    (tmp_path / "players").write_text("a file in the way")
    with pytest.raises((Py4JJavaError, PySparkException)):
        Warehouse(spark, tmp_path).create_tables()


def test_failed_load_is_not_visible_in_any_table(spark, tmp_path):
    store = TableStore(spark, tmp_path / "odd [name] {1}")
    store.append({LEFT: spark.range(1), RIGHT: spark.range(1)}, note="first")
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.append(
            {LEFT: spark.range(5), RIGHT: spark.range(1).selectExpr("1 div id AS id")},
            note="failed",
        )
    assert store.last_load()["note"] == "first"
    store.append({LEFT: spark.range(7, 8)})
    assert_rows_equal(store.read(LEFT), [(0,), (7,)])
    assert_rows_equal(store.read(RIGHT), [(0,)])
    assert store.folder.names("left/*") == ["load_id=1", "load_id=3"]
    assert store.obsolete_paths(LEFT) == [store.folder.path("_drafts/2/left")]


def test_replace_supersedes_earlier_loads_but_preserves_reader_snapshots(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.append({LEFT: spark.range(1)})
    snapshot_df = store.read(LEFT)
    store.replace({LEFT: spark.range(1, 2)})
    store.append({LEFT: spark.range(2, 3)})
    assert_rows_equal(store.read(LEFT), [(1,), (2,)])
    assert_rows_equal(snapshot_df, [(0,)])
    assert store.obsolete_paths(LEFT) == [store.folder.path("left/load_id=1")]


def test_append_fails_when_concurrent_writer_commits_first(spark, tmp_path):
    class StalledTableStore(TableStore):
        def _write_all(self, rows, load_id):
            TableStore(spark, tmp_path).append({LEFT: spark.range(1)})
            super()._write_all(rows, load_id)

    with pytest.raises(RuntimeError, match="another writer"):
        StalledTableStore(spark, tmp_path).append({LEFT: spark.range(5)})
    assert_rows_equal(TableStore(spark, tmp_path).read(LEFT), [(0,)])


def test_plain_parquet_table_is_readable_but_rejects_appends(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "left"))
    with pytest.raises(ValueError, match="no load wrote"):
        TableStore(spark, tmp_path).append({LEFT: spark.range(1)})
    assert TableStore(spark, tmp_path).read(LEFT).count() == 3


def test_import_rejects_non_empty_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append({LEFT: spark.range(1)})
    with pytest.raises(ValueError, match="already holds data"):
        warehouse.import_tables(warehouse)


def test_temporary_location_is_in_checkpoint_dir_and_removed_on_exit(spark):
    checkpoint_dir = Folder(spark, scratch.get_checkpoint_dir(spark))
    with scratch.temporary_location(spark, "test") as path:
        relative_path = path.removeprefix(f"{checkpoint_dir.uri}/")
        scratch.materialize_to_parquet(spark.range(1), path)
        assert checkpoint_dir.exists(relative_path)
    assert not checkpoint_dir.exists(relative_path)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
