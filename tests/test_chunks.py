"""Tests for chunked folder loads with new, corrected and deleted files, and for paginated file listing."""

from __future__ import annotations

import os
import re
from collections import Counter
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from scorebook.plans.load import LoadReport, load_folder
from scorebook.quality import constraints
from scorebook.sources import folder as folders
from scorebook.streaming import chunks
from scorebook.streaming.chunks import load_in_chunks, watch_folder
from scorebook.tables import INNINGS, MATCH_SOURCES, OFFICIALS, PLAYERS, REJECTS
from scorebook.warehouse.layout import Layout
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.documents import MATCH_TEXT, changed
from tests.support.plain_loader import Document
from tests.support.spark import executed_plans, plan_of
from tests.support.warehouses import (
    InterruptedWarehouse,
    digests,
    expected_digests,
    write_files,
)


def assert_warehouse_matches(warehouse: Warehouse, bodies: dict[str, str]) -> None:
    assert_rows_equal(
        digests(warehouse),
        expected_digests({name: Document(body) for name, body in bodies.items()}),
    )


def test_chunked_load_resumes_after_mid_chunk_failure(spark, tmp_path):
    bodies = {
        f"{index}.json": changed({"info.dates": [f"day {index}"]}) for index in range(5)
    }
    folder = write_files(tmp_path / "inbox", bodies)
    location = tmp_path / "warehouse"
    warehouse = Warehouse(spark, location)

    with pytest.raises(StreamingQueryException, match="interrupted"):
        load_in_chunks(
            folder, InterruptedWarehouse(spark, location, failing_load=2), chunk_size=3
        )
    assert (warehouse.matches.count(), warehouse.deliveries.count()) == (3, 18)

    new_files = {"cut.json": "{", "empty.json": "", "_late.json": MATCH_TEXT}
    write_files(tmp_path / "inbox", {**new_files, "old/1.json": MATCH_TEXT})
    assert load_in_chunks(folder, warehouse, chunk_size=3) == LoadReport(
        loaded=3, rejected=2
    )
    assert_warehouse_matches(warehouse, bodies | new_files)


def test_chunks_share_spark_jobs_but_get_separate_load_ids(spark, tmp_path):
    body_with_umpire = changed({"info.officials": {"umpires": ["Uma"]}})
    bodies = {f"{index}.json": body_with_umpire for index in range(12)}
    folder = write_files(tmp_path / "inbox", bodies)
    warehouse = Warehouse(spark, tmp_path / "ware [house]")
    with executed_plans(spark) as plans:
        assert load_in_chunks(
            folder, warehouse, chunk_size=2, with_officials=True
        ) == LoadReport(loaded=12)
    assert sum("binaryFile" in plan for plan in plans) == 1
    sources_df = warehouse.read_with_load_id(MATCH_SOURCES)
    for table, rows_per_load in {MATCH_SOURCES: 2, INNINGS: 12, OFFICIALS: 2}.items():
        table_df = warehouse.read_with_load_id(table).join(
            sources_df, ["match_id", "load_id"], "left_semi"
        )
        assert_rows_equal(
            table_df.groupBy("load_id").count(),
            [(load_id, rows_per_load) for load_id in range(1, 7)],
        )
    assert_rows_equal(
        warehouse.read_with_load_id(PLAYERS).groupBy("load_id").count(), [(1, 4)]
    )
    assert constraints.find_primary_key_violations(warehouse).isEmpty()
    assert_warehouse_matches(warehouse, bodies)


def test_file_corrected_before_its_chunk_runs_is_loaded_once(spark, tmp_path):
    folder = write_files(tmp_path / "inbox", {"1.json": MATCH_TEXT})
    location = tmp_path / "warehouse"
    for body in ("{", MATCH_TEXT):
        failing_load = len(list(location.glob("_loads/*.pending"))) + 1
        with pytest.raises(StreamingQueryException, match="interrupted"):
            load_in_chunks(folder, InterruptedWarehouse(spark, location, failing_load))
        write_files(tmp_path / "inbox", {"2.json": body})
    warehouse = Warehouse(spark, location)
    assert load_in_chunks(folder, warehouse) == LoadReport(loaded=2)
    assert warehouse.read(REJECTS).isEmpty()
    assert_warehouse_matches(warehouse, dict.fromkeys(["1.json", "2.json"], MATCH_TEXT))


def test_loads_corrected_files_once_and_skips_unchanged_files(spark, tmp_path):
    same_size_invalid_body = MATCH_TEXT.replace('"gender"', '"gendre"')
    folder = write_files(
        tmp_path / "inbox",
        {
            "1.json": same_size_invalid_body,
            "_2.json": "{",
            "3.json": "",
            "4.json": MATCH_TEXT,
        },
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert load_in_chunks(folder, warehouse) == LoadReport(loaded=1, rejected=3)
    assert load_in_chunks(folder, warehouse) == LoadReport()
    assert warehouse.last_load()["load_id"] == 1

    write_files(
        tmp_path / "inbox",
        {
            "1.json": MATCH_TEXT,
            "_2.json": MATCH_TEXT,
            "4.json": changed({"innings": []}),
        },
    )
    os.utime(tmp_path / "inbox" / "_2.json", (1, 1))
    assert load_in_chunks(folder, warehouse, chunk_size=1) == LoadReport(loaded=2)
    assert_warehouse_matches(
        warehouse, dict.fromkeys(["1.json", "_2.json", "4.json"], MATCH_TEXT)
    )


def test_chunks_are_clustered_by_key_bucket(spark, tmp_path):
    folder = write_files(
        tmp_path / "inbox", {f"{index}.json": "{" for index in range(90)}
    )
    assert load_in_chunks(
        folder, Warehouse(spark, tmp_path / "warehouse"), chunk_size=30
    ) == LoadReport(rejected=90)
    partitions_per_load = Counter(
        path.parent.name
        for path in (tmp_path / "warehouse" / "rejects").glob("*/key_bucket=*")
    )
    assert (
        len(partitions_per_load) == 3
        and partitions_per_load.total() <= Layout.key_buckets + 2
    )


def test_chunk_does_not_write_a_file_to_every_match_bucket(spark, tmp_path):
    bodies = {f"{index}.json": MATCH_TEXT for index in range(60)}
    warehouse = Warehouse(
        spark, tmp_path / "warehouse", Layout(match_buckets=6, key_buckets=1)
    )
    assert load_in_chunks(
        write_files(tmp_path / "inbox", bodies), warehouse, chunk_size=15
    ) == LoadReport(loaded=60)
    for table in ("matches", "innings"):
        assert (
            6
            <= len(
                list((tmp_path / "warehouse" / table).glob("load_id=[1-4]/*.parquet"))
            )
            <= 6 + 3
        )
    assert constraints.find_primary_key_violations(warehouse).isEmpty()
    assert_warehouse_matches(warehouse, bodies)


def test_chunk_writes_one_players_file_that_later_loads_deduplicate_against(
    spark, tmp_path
):
    folder = write_files(
        tmp_path / "inbox", {"1.json": MATCH_TEXT, "2.json": MATCH_TEXT}
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert load_in_chunks(folder, warehouse, chunk_size=1) == LoadReport(loaded=2)
    assert (
        len(list((tmp_path / "warehouse" / "players" / "load_id=1").rglob("*.parquet")))
        == 1
    )

    write_files(tmp_path / "inbox", {"3.json": MATCH_TEXT})
    assert load_folder(spark, folder, warehouse.folder.uri) == LoadReport(
        loaded=1, already_loaded=2
    )
    assert_rows_equal(
        warehouse.read_with_load_id(PLAYERS).groupBy("load_id").count(), [(1, 4)]
    )


def test_batch_count_does_not_grow_with_folder_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chunks, "FILES_PER_CORE", 1)
    file_count = 4 * spark.sparkContext.defaultParallelism
    folder = write_files(
        tmp_path / "inbox", {f"{index}.json": "{" for index in range(file_count)}
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    with executed_plans(spark) as plans:
        assert load_in_chunks(folder, warehouse, chunk_size=1) == LoadReport(
            rejected=file_count
        )
    assert sum("binaryFile" in plan for plan in plans) <= 3
    assert warehouse.last_load()["load_id"] == file_count


def test_watch_folder_resumes_from_chunked_load_and_loads_corrected_files(
    spark, tmp_path
):
    folder = write_files(
        tmp_path / "inbox", {"_1.json": MATCH_TEXT, "_2.json": "{", "3.json": ""}
    )
    reports = Queue()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert load_in_chunks(folder, warehouse, 2) == LoadReport(loaded=1, rejected=2)
    stream = watch_folder(folder, warehouse, 2, every="1 second", on_chunk=reports.put)
    try:
        for name in ("_4.json", "3.json"):
            (tmp_path / "whole").write_text(MATCH_TEXT)
            (tmp_path / "whole").replace(tmp_path / "inbox" / name)
            assert reports.get(timeout=60) == LoadReport(loaded=1)
    finally:
        stream.stop()


def test_read_page_uses_python_only_as_a_fallback_and_ignores_missing_files(
    spark, tmp_path
):
    bodies = {
        "a.json": "{}",
        "é [1].json": "[]",
        "empty.json": "",
        "_b.json": "1",
        "gone.json": "2",
        "_gone.json": "3",
    }
    folder = write_files(tmp_path, bodies)
    with folders.listed(spark, folder) as listing_df:
        pages = [
            listing_df.where("file_name NOT RLIKE '^_|gone'").toArrow(),
            listing_df.toArrow(),
        ]
    for name in ("gone.json", "_gone.json"):
        (tmp_path / name).unlink()
        del bodies[name]
    spark_readable_df, all_files_df = (
        folders.read_page(spark, page, folder) for page in pages
    )
    assert "binaryFile" in plan_of(spark_readable_df) and not re.search(
        "Python|Arrow", plan_of(spark_readable_df)
    )
    assert_rows_equal(all_files_df.select("file_name", "body"), bodies.items())


def test_small_page_partition_count_scales_with_byte_size(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path, {f"{index}.json": " " * 100 for index in range(40)})
    with folders.listed(spark, folder) as listing_df:
        page = listing_df.toArrow()
    assert folders.read_page(spark, page, folder).rdd.getNumPartitions() == 1
    monkeypatch.setattr(folders, "MIN_BYTES_PER_TASK", 2000)
    assert folders.read_page(spark, page, folder).rdd.getNumPartitions() == 2


def test_multi_page_folder_is_committed_as_one_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "FILES_PER_PAGE", 4)
    bodies = {f"{index}.json": MATCH_TEXT if index % 5 else "{" for index in range(12)}
    folder = write_files(tmp_path / "inbox", bodies)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    with folders.listed(spark, folder) as listing_df:
        assert [len(page) for page in folders.paginate_listing(listing_df, 12)] == [
            4,
            4,
            4,
        ]
    assert load_folder(spark, folder, warehouse.folder.uri) == LoadReport(
        loaded=9, rejected=3
    )
    assert (
        warehouse.last_load()["load_id"] == 1
        and constraints.find_primary_key_violations(warehouse).isEmpty()
    )
    assert_warehouse_matches(warehouse, bodies)


def test_loads_folder_from_hadoop_only_filesystem(spark, tmp_path):
    bodies = {"a b.json": MATCH_TEXT, "b.json": ""}
    folder = write_files(
        tmp_path / "inbox",
        {**bodies, "old.json/c.json": MATCH_TEXT, "README.txt": "notes"},
    )
    spark.conf.set("fs.viewfs.mounttable.elsewhere.link./inbox", f"file://{folder}")
    assert load_folder(
        spark, "viewfs://elsewhere/inbox", tmp_path / "warehouse"
    ) == LoadReport(loaded=1, rejected=1)
    assert_warehouse_matches(Warehouse(spark, tmp_path / "warehouse"), bodies)
