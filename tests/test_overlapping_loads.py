"""Tests for concurrent loads, such as a scheduled run starting before the previous one finishes."""

from __future__ import annotations

import pytest

from scorebook.plans.load import LoadReport, load_files, load_folder, load_listed
from scorebook.plans.revisions import apply_revisions
from scorebook.quality import constraints
from scorebook.sources.folder import listed
from scorebook.tables import LANDINGS, Table
from scorebook.warehouse.store import LOAD_MARKER_TEMPLATE, PENDING, READY, LoadConflict
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.documents import MATCH_TEXT, make_landing
from tests.support.warehouses import digests, write_files

NUMBERS = Table("numbers", {"id": "bigint"})


def load_inbox(spark, inbox, warehouse, load_fn) -> LoadReport:
    if load_fn is load_listed:
        with listed(spark, str(inbox)) as listing:
            return load_listed(listing, str(inbox), warehouse)
    landings = [
        make_landing(file_id, path.name, path.read_text())
        for file_id, path in enumerate(sorted(inbox.iterdir()))
    ]
    return load_fn(spark.createDataFrame(landings, LANDINGS.ddl), warehouse)


@pytest.mark.parametrize("load", [load_listed, load_files, apply_revisions])
def test_conflicting_load_commits_nothing_and_can_be_retried(spark, tmp_path, load):
    inbox = tmp_path / "inbox"
    location = tmp_path / "warehouse"
    write_files(inbox, {"1.json": MATCH_TEXT, "2.json": MATCH_TEXT})

    class ConcurrentLoadWarehouse(Warehouse):
        def highest_innings_id(self) -> int:
            max_id = super().highest_innings_id()
            load_folder(spark, str(inbox), location, limit=1)
            return max_id

    with pytest.raises(LoadConflict, match="since load 0"):
        load_inbox(spark, inbox, ConcurrentLoadWarehouse(spark, location), load)
    warehouse = Warehouse(spark, location)
    assert warehouse.last_load()["load_id"] == 1
    assert load_inbox(spark, inbox, warehouse, load) == LoadReport(
        loaded=1, already_loaded=1
    )
    assert_rows_equal(
        digests(warehouse).select("file_name"), [("1.json",), ("2.json",)]
    )
    assert constraints.find_primary_key_violations(warehouse).isEmpty()


def test_abandoned_pending_load_does_not_conflict(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    base_load_id = warehouse.prepare()
    warehouse.folder.create_text(LOAD_MARKER_TEMPLATE.format(1, PENDING), "{}")
    warehouse.append({NUMBERS: spark.range(1)}, base_load_id)
    assert_rows_equal(warehouse.read(NUMBERS), [(0,)])


def test_append_conflicts_when_earlier_load_becomes_ready_during_write(spark, tmp_path):
    class ConcurrentCommitWarehouse(Warehouse):
        def _write_all(self, dfs_by_table, load_id):
            self.folder.rename(
                LOAD_MARKER_TEMPLATE.format(1, PENDING),
                LOAD_MARKER_TEMPLATE.format(1, READY),
            )
            super()._write_all(dfs_by_table, load_id)

    warehouse = ConcurrentCommitWarehouse(spark, tmp_path)
    base_load_id = warehouse.prepare()
    warehouse.folder.create_text(LOAD_MARKER_TEMPLATE.format(1, PENDING), "{}")
    with pytest.raises(LoadConflict):
        warehouse.append({NUMBERS: spark.range(1)}, base_load_id)
    assert_rows_equal(warehouse.read(NUMBERS), [])
