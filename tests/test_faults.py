"""Tests for reject records as files are overwritten, reverted and fixed. All errors are synthetic."""

from __future__ import annotations

from scorebook.plans.faults import current_faults, fault_history
from scorebook.plans.load import load_folder
from scorebook.plans.revisions import apply_revisions
from scorebook.tables import LANDINGS
from scorebook.warehouse.warehouse import Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.documents import MATCH_TEXT, changed, create_df, make_landing
from tests.support.plain_loader import build_error_records
from tests.support.warehouses import write_files

BAD_GENDER, BAD_VENUE, BAD_INNINGS = (
    changed({path: 5}) for path in ("info.gender", "info.venue", "innings.0.team")
)


def sizes(warehouse: Warehouse) -> list[int]:
    return [warehouse.read(table).count() for table in warehouse.tables]


def test_each_version_is_recorded_once_with_correct_status(spark, tmp_path):
    versions_by_file = {
        "changed.json": [BAD_GENDER, BAD_VENUE, BAD_VENUE],
        "back.json": [BAD_GENDER, "", BAD_GENDER],
        "mended.json": ["{", BAD_INNINGS, BAD_VENUE],
    }
    errors_per_load = [
        [
            ("changed.json", "info.gender"),
            ("back.json", "info.gender"),
            ("mended.json", None),
        ],
        [("changed.json", "info.venue"), ("back.json", None)],
        [("changed.json", "info.venue"), ("back.json", "info.gender")],
    ]
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for version, expected_errors in enumerate(errors_per_load):
        folder = write_files(
            tmp_path / "inbox",
            {name: bodies[version] for name, bodies in versions_by_file.items()},
        )
        load_folder(spark, folder, warehouse.folder.uri)
        assert_rows_equal(
            current_faults(warehouse).select("file_name", "path"), expected_errors
        )

    counts_before = sizes(warehouse)
    load_folder(spark, folder, warehouse.folder.uri)
    assert sizes(warehouse) == counts_before
    columns = (
        "file_name",
        "load_id",
        "innings_position",
        "reason",
        "path",
        "problem",
        "status",
    )
    expected = [
        (name, *record)
        for name, bodies in versions_by_file.items()
        for record in build_error_records(bodies)
    ]
    assert_rows_equal(fault_history(warehouse).select(*columns), expected)

    warehouse_copy = Warehouse(spark, tmp_path / "copy")
    warehouse_copy.import_tables(warehouse)
    assert_rows_equal(
        current_faults(warehouse_copy).select("file_name", "path"), errors_per_load[-1]
    )


def test_undecodable_versions_are_distinguished_by_raw_bytes(spark, tmp_path):
    for content in (b"\xff", b"\xfe"):
        load_folder(
            spark,
            write_files(tmp_path / "inbox", {"a.json": content}),
            tmp_path / "warehouse",
        )
    history_df = fault_history(Warehouse(spark, tmp_path / "warehouse"))
    assert_rows_equal(
        history_df.select("load_id", "status"), [(1, "superseded"), (2, "current")]
    )


def test_revision_error_stays_current_until_valid_revision_is_loaded(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    bodies = [MATCH_TEXT, BAD_GENDER, BAD_VENUE, MATCH_TEXT]

    def apply_and_get_statuses(*versions: int):
        apply_revisions(
            create_df(
                spark,
                LANDINGS,
                [make_landing(v, "a.json", bodies[v]) for v in versions],
            ),
            warehouse,
        )
        return fault_history(warehouse).select("path", "status")

    assert_rows_equal(
        apply_and_get_statuses(0, 1, 2),
        [("info.gender", "superseded"), ("info.venue", "current")],
    )
    assert_rows_equal(
        apply_and_get_statuses(1),
        [("info.gender", "superseded"), ("info.venue", "current")],
    )
    assert_rows_equal(
        apply_and_get_statuses(3), [("info.gender", "mended"), ("info.venue", "mended")]
    )
