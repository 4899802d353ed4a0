"""Loads from folders, archives and landing logs, compared with the plain-Python loader."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from scorebook.documents.landed import read_landed_files
from scorebook.plans import queries
from scorebook.plans.load import (
    LoadReport,
    load_files,
    load_folder,
    load_zip_file,
    load_zip_files,
)
from scorebook.plans.revisions import apply_revisions
from scorebook.quality import constraints
from scorebook.sources import archives, entries
from scorebook.sources.folder import read_folder
from scorebook.streaming.chunks import load_in_chunks
from scorebook.tables import LANDINGS, MATCH_SOURCES, REJECTS
from scorebook.warehouse.warehouse import Warehouse
from tests.support import plain_loader
from tests.support.compare import assert_rows_equal, read_table_rows, collect_tuples
from tests.support.documents import (
    MATCH_TEXT,
    changed,
    create_landings_df,
    create_df,
    make_landing,
    make_zip,
)
from tests.support.warehouses import digests, expected_digests, write_files


def read_latest_documents(data_dir):
    return plain_loader.get_latest_documents(read_table_rows(data_dir, "match_files"))


def test_folder_load_is_complete_consistent_and_repeatable(spark, odd_dir, tmp_path):
    landings = sorted(
        read_table_rows(odd_dir, "match_files"),
        key=lambda row: (row["landed_at"], row["file_id"]),
    )
    folder = write_files(
        tmp_path / "in box", {row["file_name"]: row["body"] for row in landings}
    )
    documents = read_latest_documents(odd_dir)
    loaded = len(plain_loader.loadable(documents))
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    assert load_folder(
        spark, folder, warehouse.folder.uri, with_officials=True
    ) == LoadReport(loaded, len(documents) - loaded)
    assert load_folder(spark, folder, warehouse.folder.uri) == LoadReport(
        0, len(documents) - loaded, loaded
    )

    assert_rows_equal(digests(warehouse), expected_digests(documents))
    assert_rows_equal(
        warehouse.read(REJECTS).select("file_name", "innings_position", "reason"),
        [
            (name, *row)
            for name, document in documents.items()
            for row in document.rejects()
        ],
    )
    assert constraints.find_primary_key_violations(warehouse).isEmpty()
    assert constraints.find_foreign_key_violations(warehouse).isEmpty()
    assert (
        constraints.null_counts(warehouse)
        .where("null_rows > 0 OR total_rows = 0")
        .isEmpty()
    )


def test_any_file_name_is_read_whole_or_in_chunks(spark, tmp_path):
    names = [
        "é.json",
        "at 10:30.json",
        "back\\slash.json",
        "two\nlines.json",
        "#?%.json",
        ".json",
    ]
    folder = write_files(tmp_path / "inbox", dict.fromkeys(names, MATCH_TEXT))
    bodies = read_folder(spark, folder, lambda files: files.select("file_name", "body"))
    assert_rows_equal(bodies, [(name, MATCH_TEXT) for name in names])
    assert load_in_chunks(
        folder, Warehouse(spark, tmp_path / "warehouse")
    ) == LoadReport(loaded=len(names))


def test_an_empty_folder_gives_empty_tables(spark, tmp_path):
    folder = write_files(tmp_path / "inbox", {})
    assert load_folder(spark, folder, tmp_path / "whole") == LoadReport()
    assert (
        load_in_chunks(folder, Warehouse(spark, tmp_path / "chunked")) == LoadReport()
    )
    for name in ("whole", "chunked"):
        assert spark.read.parquet(str(tmp_path / name / "matches")).isEmpty()


def test_archive_load(spark, data_dir, tmp_path):
    downloads = read_table_rows(data_dir, "match_archives")
    assert_rows_equal(
        queries.ingest_archives(spark, data_dir, tmp_path),
        expected_digests(plain_loader.get_latest_archive_documents(downloads)),
    )
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.officials.isEmpty()
    assert_rows_equal(
        warehouse.read(REJECTS)
        .where("reason = 'unreadable_archive'")
        .select("file_id"),
        [
            (row["archive_id"],)
            for row in downloads
            if plain_loader.entries(row["content"]) is None
        ],
    )


def expected_members(content):
    members = plain_loader.entries(content)
    if members is None:
        return [(0, None, None)]
    return [
        (number, name, unpacked)
        for number, (name, unpacked) in enumerate(members, 1)
        if not name.endswith("/")
    ]


def test_unpacked_members(spark, data_dir):
    expected = [
        (
            (
                row["archive_id"],
                number,
                name,
                plain_loader.is_document(name),
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
            if number
            else (row["archive_id"], 0, None, None, None, None)
        )
        for row in read_table_rows(data_dir, "match_archives")
        for number, name, content in expected_members(row["content"])
    ]
    assert_rows_equal(queries.unpack_archives(spark, data_dir), expected)


def test_zip_files_are_unpacked_in_slices(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(entries, "BYTES_PER_TASK", 4000)
    monkeypatch.setattr(entries, "BATCH_BYTES", 100)
    contents = {
        f"part {row['archive_id']}.zip": row["content"]
        for row in read_table_rows(odd_dir, "match_archives")
        if row["content"]
    }
    folder = write_files(tmp_path / "downloads", contents)
    assert_rows_equal(
        archives.extract_members(archives.list_zip_files(spark, folder)).drop(
            "archive_id", "fetched_at"
        ),
        [
            (name, *member)
            for name, content in contents.items()
            for member in expected_members(content)
        ],
    )
    assert load_zip_files(
        spark, f"{folder}/part 0.zip", tmp_path / "warehouse", limit=1
    ) == LoadReport(loaded=1)
    rest = LoadReport(loaded=2, rejected=2, already_loaded=1, unreadable_archives=3)
    assert load_zip_files(spark, folder, tmp_path / "warehouse") == rest


def test_trial_run_chooses_before_it_validates(spark, odd_dir):
    chosen = list(read_latest_documents(odd_dir).items())[:10]
    expected = [
        (name, False, 0, 0) if one.reason else (name, True, *one.totals()[:2])
        for name, one in chosen
    ]
    assert {row[1] for row in expected} == {True, False}
    assert_rows_equal(queries.ingest_trial_run(spark, odd_dir), expected)


def test_load_into_stored_tables_adds_rows_once_with_new_ids(spark, odd_dir, tmp_path):
    documents = plain_loader.loadable(read_latest_documents(odd_dir)).values()
    rostered = [player[0] for document in documents for player in document.roster()]
    added = {
        "matches": len(documents),
        "innings": sum(len(document.deliveries()) for document in documents),
        "players": len(
            set(rostered)
            - {row["player_id"] for row in read_table_rows(odd_dir, "stored_players")}
        ),
        "match_players": len(rostered),
        "officials": 0,
    }
    before = {name: len(read_table_rows(odd_dir, f"stored_{name}")) for name in added}
    assert_rows_equal(
        queries.ingest_into_stored_tables(spark, odd_dir, tmp_path),
        [
            (name, before[name], added[name], before[name] + added[name])
            for name in added
        ],
    )
    ids = collect_tuples(
        Warehouse(spark, tmp_path)
        .deliveries.where("created_at IS NOT NULL")
        .select("innings_id")
    )
    assert len(set(ids)) == before["innings"] + added["innings"]


def test_stored_players_stay_and_the_first_file_names_new_ones(spark, data_dir):
    players = {
        row["player_id"]: (row["player_name"], row["registry_id"], False)
        for row in read_table_rows(data_dir, "stored_players")
    }
    for document in plain_loader.loadable(read_latest_documents(data_dir)).values():
        for player_id, _, name, registry_id in document.roster():
            players.setdefault(player_id, (name, registry_id, True))
    assert_rows_equal(
        queries.merge_new_players(spark, data_dir),
        [(key, *row) for key, row in players.items()],
    )


def test_officials(spark, data_dir):
    documents = plain_loader.loadable(read_latest_documents(data_dir))
    expected = [
        (name, *row)
        for name, document in documents.items()
        for row in document.officials()
    ]
    assert_rows_equal(queries.extract_officials(spark, data_dir), expected)


def test_reports_read_the_loaded_archives(spark, odd_dir):
    assert_rows_equal(
        queries.archives_to_reports(spark, odd_dir),
        [
            ("team_win_records", 2019, "female", "North", 3, 3, 100.0),
            ("team_win_records", 2019, "female", "South", 2, 0, 0.0),
            ("team_win_records", 2019, "female", "unknown", 1, 0, 0.0),
            ("best_team_per_gender", None, "female", "North", 3, 3, 100.0),
            ("top_strike_rates", None, None, "Ada", 9, 33, 366.67),
            ("top_strike_rates", None, None, "Cat", 2, 2, 100.0),
            ("top_strike_rates", None, None, "Dee", 0, 0, None),
        ],
    )


def test_the_last_loadable_landing_is_stored(spark, odd_dir):
    expected = {}
    for row in plain_loader.deduplicate_and_sort_landings(
        read_table_rows(odd_dir, "match_files")
    ):
        document = plain_loader.Document(row["body"])
        if not document.reason:
            described = map(document.match().get, ("venue", "outcome_winner"))
            expected[row["file_name"]] = (
                row["file_name"],
                row["file_id"],
                *described,
                *document.totals()[:3],
            )
    assert_rows_equal(queries.upsert_revised_matches(spark, odd_dir), expected.values())


def test_a_revision_replaces_all_rows_and_keeps_the_match_id(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    shorter = changed(
        {
            "innings.0.overs": [],
            "info.players": {"North": ["Eve"]},
            "info.officials": None,
        }
    )
    first = create_df(spark, LANDINGS, [make_landing(1, "a.json", MATCH_TEXT)])
    later = create_df(
        spark,
        LANDINGS,
        [make_landing(2, "a.json", shorter), make_landing(3, "a.json", "{")],
    )

    apply_revisions(first, warehouse, with_officials=True)
    match_id = warehouse.matches.first().match_id
    assert apply_revisions(later, warehouse) == LoadReport(loaded=1, rejected=1)
    assert apply_revisions(first.union(later), warehouse) == LoadReport(
        rejected=1, already_loaded=2
    )

    assert_rows_equal(
        warehouse.read(MATCH_SOURCES).select("match_id", "file_id"), [(match_id, 2)]
    )
    assert_rows_equal(
        warehouse.deliveries.select("match_id", "team"), [(match_id, "South")] * 2
    )
    assert_rows_equal(warehouse.match_players.select("player_id"), [("Eve",)])
    assert_rows_equal(
        warehouse.read(REJECTS).select("file_id", "reason"), [(3, "malformed_document")]
    )
    assert warehouse.officials.isEmpty()
    assert warehouse.players.count() == 5


def test_delivery_ids_rise_in_play_order_across_loads(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for names in (["a.json", "b.json"], ["c.json"]):
        load_files(
            create_landings_df(spark, dict.fromkeys(names, MATCH_TEXT)), warehouse
        )
    balls = collect_tuples(
        warehouse.deliveries.orderBy("innings_id").select(
            "innings_id", "innings_number", "ball"
        )
    )
    assert len({ball[0] for ball in balls}) == 18
    assert [ball[1:] for ball in balls] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 1),
        (2, 2),
    ] * 3


def test_a_folder_that_cannot_be_listed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_folder(spark, tmp_path / "absent", tmp_path / "warehouse")


@pytest.mark.parametrize("name", ["absent.zip", "empty.zip", "cut.zip"])
def test_one_zip_file_that_cannot_be_read_loads_nothing(spark, tmp_path, name):
    write_files(
        tmp_path, {"empty.zip": b"", "cut.zip": make_zip(("a.json", MATCH_TEXT))[:-9]}
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND|not a readable ZIP"):
        load_zip_file(spark, tmp_path / name, tmp_path / "warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_writing_queries_can_run_again_on_a_used_location(spark, odd_dir, tmp_path):
    def run_twice(query):
        warehouse = Warehouse(spark, tmp_path / query.__name__)
        outcomes = []
        for _ in range(2):
            result = query(spark, odd_dir, warehouse.folder.uri).toArrow()
            outcomes.append(
                (result, [warehouse.read(table).count() for table in warehouse.tables])
            )
        assert_rows_equal(outcomes[1][0], collect_tuples(outcomes[0][0]))
        assert outcomes[1][1] == outcomes[0][1]

    extracts = [queries.extract_officials, queries.reject_log, queries.unpack_archives]
    copies = [
        queries.merge_new_players,
        queries.create_tables,
        queries.ingest_into_stored_tables,
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(run_twice, extracts + copies))


def test_a_load_after_extracting_officials_takes_every_file(spark, odd_dir, tmp_path):
    officials = queries.extract_officials(spark, odd_dir, tmp_path).count()
    warehouse = Warehouse(spark, tmp_path)
    load_files(read_landed_files(spark, odd_dir), warehouse, with_officials=True)
    assert_rows_equal(
        digests(warehouse), expected_digests(read_latest_documents(odd_dir))
    )
    assert warehouse.officials.count() == officials


@pytest.mark.parametrize("cuts", [[0, 3], [0, 1, 2, 3]])
def test_players_and_rejects_do_not_depend_on_how_versions_are_batched(
    spark, tmp_path, cuts
):
    middle = changed({"info.players.North": ["Eve"], "innings.0.team": 5})
    versions = [
        make_landing(number, "a.json", body)
        for number, body in enumerate([MATCH_TEXT, middle, MATCH_TEXT])
    ]
    warehouse = Warehouse(spark, tmp_path)
    for start, end in zip(cuts, cuts[1:]):
        apply_revisions(create_df(spark, LANDINGS, versions[start:end] * 2), warehouse)
    assert_rows_equal(
        warehouse.players.select("player_name"),
        [("Ada",), ("Bea",), ("Cat",), ("Dee",), ("Eve",)],
    )
    assert_rows_equal(
        warehouse.read(REJECTS).select("file_id", "innings_position"), [(1, 1)]
    )
    assert_rows_equal(warehouse.read(MATCH_SOURCES).select("file_id"), [(2,)])
