"""End-to-end CLI tests, from ZIP ingestion to reports."""

from __future__ import annotations

import pytest

from scorebook.cli import main
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.documents import MATCH_TEXT, changed, make_zip
from tests.support.warehouses import write_files


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_archive_load_supports_reports_sql_and_built_in_queries(spark, run, tmp_path):
    write_files(
        tmp_path,
        {
            "all.zip": make_zip(
                ("1.json", MATCH_TEXT), ("2.json", "{"), ("README.txt", "")
            )
        },
    )
    output = run("run-all", tmp_path / "all.zip", tmp_path / "warehouse", "--officials")
    assert "loaded 1 of 2 files" in output and "366.67" in output

    run("copy", tmp_path / "warehouse", tmp_path / "copy")
    assert "Rae" in run(
        "sql",
        tmp_path / "copy",
        "SELECT official_name FROM officials JOIN matches USING (match_id)",
    )
    run("query", tmp_path / "copy", "innings_totals", "--output", tmp_path / "totals")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "totals")).select("team", "runs"),
        [("North", 14), ("South", 2)],
    )


def test_validate_and_trial_load_folder(run, tmp_path):
    folder = write_files(
        tmp_path / "inbox", {"a.json": MATCH_TEXT, "b.json": changed({"info.city": 5})}
    )
    single_file_output = run("validate", f"{folder}/a.json")
    assert "North|South" in single_file_output and "b.json" not in single_file_output
    assert "info.city" in run("validate", folder, "--breaches")
    assert "match_players" in run("init", tmp_path / "warehouse")
    assert "loaded 1 of 1 files" in run(
        "load-folder", folder, tmp_path / "warehouse", "--trial", 1
    )


def test_reports_errors_and_exports_matches_after_chunked_load(spark, run, tmp_path):
    folder = write_files(
        tmp_path / "inbox", {"a.json": MATCH_TEXT, "b.json": changed({"info.city": 5})}
    )
    assert f"{tmp_path}/warehouse/innings" in run(
        "init", tmp_path / "warehouse", "--match-buckets", 2
    )
    assert "loaded 1 of 2 files" in run(
        "load-folder", folder, tmp_path / "warehouse", "--chunks"
    )
    assert Warehouse(spark, tmp_path / "warehouse").layout.match_buckets == 2
    assert "info.city" in run("faults", tmp_path / "warehouse")
    assert "wrote 1 documents" in run(
        "export", tmp_path / "warehouse", tmp_path / "documents"
    )


def test_list_describes_the_queries(run):
    assert "team_win_records" in run("list")
