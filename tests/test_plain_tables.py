"""Tests for externally written tables: reading any layout, appending in place and quarantining invalid rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from scorebook.plans.load import LoadReport, append_archives
from scorebook.plans.quarantine import QUARANTINE_TABLES
from scorebook.plans.queries import enforce_constraints
from scorebook.quality import constraints
from scorebook.reports.queries import team_win_records
from scorebook.sources.export import DataFolder
from scorebook.streaming.queries import stream_win_records
from scorebook.tables import ARCHIVES, CORE_TABLES, MATCHES
from scorebook.warehouse.plain import PlainTables
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.documents import MATCH_TEXT, START_TIME, create_df, make_zip


@pytest.fixture
def location(spark, odd_dir, tmp_path) -> Path:
    for table in CORE_TABLES:
        writer = DataFolder(spark, odd_dir).read(table).write
        writer.parquet(
            str(tmp_path / "plain" / table.name),
            partitionBy="balls_per_over" if table is MATCHES else None,
        )
    return tmp_path / "plain"


def test_retry_completes_partial_append_without_modifying_existing_files(
    spark, location, monkeypatch
):
    def get_schemas_and_counts() -> dict:
        tables = {
            table.name: spark.read.parquet(str(location / table.name))
            for table in CORE_TABLES
        }
        return {name: (df.dtypes, df.count()) for name, df in tables.items()}

    content = make_zip(("a.json", MATCH_TEXT), ("b.json", MATCH_TEXT), ("c.json", "{"))
    archive_row = {
        "archive_id": 1,
        "archive_name": "a.zip",
        "fetched_at": START_TIME,
        "content": content,
    }
    archives_df = create_df(spark, ARCHIVES, [archive_row])
    before = get_schemas_and_counts()
    mtimes = {path: path.stat().st_mtime_ns for path in location.rglob("*.parquet")}

    with monkeypatch.context() as patch:
        original_append = PlainTables.append

        def append_without_matches(self, rows, **_):
            original_append(
                self, {table: df for table, df in rows.items() if table is not MATCHES}
            )

        patch.setattr(PlainTables, "append", append_without_matches)
        append_archives(archives_df, location)
    assert append_archives(archives_df, location) == LoadReport(loaded=2, rejected=1)
    assert append_archives(archives_df, location) == LoadReport(
        rejected=1, already_loaded=2
    )

    tables = PlainTables(spark, location)
    new_player_count = tables.players.where(
        "created_at > now() - INTERVAL 1 HOUR"
    ).count()
    added = {
        "matches": 2,
        "innings": 12,
        "players": new_player_count,
        "match_players": 8,
        "officials": 0,
    }
    assert get_schemas_and_counts() == {
        name: (dtypes, count + added[name]) for name, (dtypes, count) in before.items()
    }
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    assert tables.players.where("player_id IN ('a1', 'Bea', 'c3', 'Dee')").count() == 4
    assert (
        constraints.find_primary_key_violations(tables)
        .where("table_name IN ('matches', 'innings', 'players')")
        .isEmpty()
    )


def test_enforce_constraints_routes_every_row_to_clean_or_quarantine_table(
    spark, odd_dir, tmp_path
):
    enforce_constraints(spark, odd_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    for table in CORE_TABLES:
        combined_df = warehouse.read(table).union(
            warehouse.read(QUARANTINE_TABLES[table]).drop("reason")
        )
        assert_rows_equal(
            combined_df, collect_tuples(DataFolder(spark, odd_dir).read(table))
        )
    assert (
        constraints.find_primary_key_violations(warehouse).isEmpty()
        and constraints.find_foreign_key_violations(warehouse).isEmpty()
    )
    assert constraints.null_counts(warehouse).where("null_rows > 0").isEmpty()
