"""Tests for parsing, validation and flattening.

Hand-written examples come first, then thousands of mutated documents checked against the pure-Python reference.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from functools import cache

import pytest

from scorebook.documents import flatten, queries
from scorebook.documents.parsing import list_schema_violations, parse_documents
from scorebook.documents.targets import build_chase_targets
from scorebook.plans.queries import ingest_with_breach_records, reject_log
from scorebook.tables import INNINGS, LANDINGS, MATCHES
from tests.support import odd_tables, plain_loader
from tests.support.compare import assert_rows_equal, read_table_rows
from tests.support.documents import (
    ABSENT,
    MATCH_TEXT,
    WICKET_DELIVERY_PATH,
    changed,
    create_landings_df,
    make_landing,
    make_edge_case_bodies,
    make_single_field_mutations,
)
from tests.support.spark import plan_of, settings_changed

# Synthetic invalid documents, keyed by expected reject reason.
REJECTED_BODIES_BY_REASON = {
    "malformed_document": [
        MATCH_TEXT[:-1],
        f"[{MATCH_TEXT}]",
        changed({"info": None}),
        changed({"innings.1": 5}),
    ],
    "missing_teams_or_dates": [
        changed({"info": ABSENT}),
        changed({"info.teams": []}),
        changed({"info.dates": ABSENT}),
    ],
    "missing_match_type": [changed({"info.match_type": ""})],
    "invalid_info": [
        changed({"info.toss": ABSENT}),
        changed({"info.event.group": 1}),
        changed({"info.balls_per_over": None}),
        changed({"info.overs": 2.5}),
        changed({"info.officials.umpires": [7]}),
    ],
    "no_valid_innings": [changed({"innings": []}), changed({"innings": ABSENT})],
    "constraint_violation": [
        changed({"info.players.North": ["Ada", "Ada"]}),
        changed({"info.overs": 3_000_000_000}),
    ],
}


def parse_bodies(spark, *bodies):
    return parse_documents(
        create_landings_df(
            spark, {f"{index}.json": body for index, body in enumerate(bodies)}
        )
    )


def test_invalid_documents_get_expected_reject_reasons(spark):
    cases = [
        (reason, body)
        for reason, bodies in REJECTED_BODIES_BY_REASON.items()
        for body in bodies
    ]
    reasons_df = parse_bodies(spark, *(body for _, body in cases)).select(
        "file_id", "reason"
    )
    assert_rows_equal(reasons_df, enumerate(reason for reason, _ in cases))


def test_match_row_has_defaults_and_coerced_values(spark):
    coercible_body = changed(
        {
            "info.overs": "20",
            "info.toss.uncontested": "YES",
            "info.teams": ["North"],
            "info.outcome": {},
        }
    )
    columns = [
        "balls_per_over",
        "date",
        "season",
        "match_type_number",
        "overs",
        "toss_uncontested",
        "team_2",
        "outcome_by",
    ]
    assert_rows_equal(
        flatten.flatten_match_info(
            parse_bodies(spark, MATCH_TEXT, coercible_body)
        ).select(columns),
        [
            (6, "2019-12-31", "2019", None, 50, None, "South", '{"runs": 12}'),
            (6, "2019-12-31", "2019", None, 20, True, "unknown", None),
        ],
    )


def test_delivery_rows_count_wides_and_keep_the_first_wicket(spark):
    columns = [
        "innings_number",
        "ball",
        "batter",
        "runs_total",
        "extras_wides",
        "wicket_type",
        "fielders",
        "declared",
    ]
    assert_rows_equal(
        flatten.delivery_rows(parse_bodies(spark, MATCH_TEXT)).select(columns),
        [
            (1, 1, "Ada", 4, None, None, [], None),
            (1, 2, "Ada", 2, 2, None, [], None),
            (1, 3, "Ada", 7, None, None, [], None),
            (1, 4, "Ada", 1, None, "run out", ["Sam"], None),
            (2, 1, "Cat", 1, None, None, [], None),
            (2, 2, "Dee", 1, 1, None, [], None),
        ],
    )


def test_innings_numbering_excludes_dropped_but_includes_empty_innings(spark):
    invalid_innings_body = changed(
        {f"{WICKET_DELIVERY_PATH}.wickets.0.fielders.0.name": ABSENT}
    )
    deliveries_df = flatten.delivery_rows(
        parse_bodies(spark, invalid_innings_body, changed({"innings.0.overs": []})),
        "file_id",
    )
    assert_rows_equal(
        deliveries_df.select("file_id", "team", "innings_number").distinct(),
        [(0, "South", 1), (1, "South", 2)],
    )


def test_player_id_falls_back_to_the_name(spark):
    assert_rows_equal(
        flatten.roster_rows(parse_bodies(spark, MATCH_TEXT)).select(
            "player_id", "player_name", "registry_id"
        ),
        [
            ("a1", "Ada", "a1"),
            ("Bea", "Bea", ""),
            ("c3", "Cat", "c3"),
            ("Dee", "Dee", None),
        ],
    )


def test_schema_violations_include_field_path(spark):
    body = changed(
        {
            "info.toss": ABSENT,
            "info.registry.people.Ada": None,
            f"{WICKET_DELIVERY_PATH}.runs.total": 1.5,
        }
    )
    assert_rows_equal(
        list_schema_violations(create_landings_df(spark, {"a.json": body})).select(
            "path", "problem"
        ),
        [
            ("info.toss", "missing"),
            ("info.registry.people.Ada", "null"),
            (f"{WICKET_DELIVERY_PATH}.runs.total", "wrong_type"),
        ],
    )


def test_each_document_is_parsed_once_without_python_udfs(spark, sample_dir):
    with settings_changed(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = plan_of(
            queries.flatten_deliveries(spark, sample_dir).where("runs_total > 0")
        )
    assert plan.count("from_json(StructField(parts") == 1
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.fixture(scope="module")
def faults_dir(tmp_path_factory):
    landings = [
        make_landing(index, f"{index}.json", body)
        for index, body in enumerate(
            make_single_field_mutations() + make_edge_case_bodies()
        )
    ]
    return odd_tables.write_data_folder(
        tmp_path_factory.mktemp("faults"), {LANDINGS: landings}
    )


@pytest.fixture(params=["sample", "faults"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@cache
def documents_in(folder):
    return plain_loader.get_latest_documents(read_table_rows(folder, "match_files"))


def read_loadable_documents(folder):
    return plain_loader.loadable(documents_in(folder))


def test_validation_results(spark, folder):
    expected = [
        (name, *document.verdict()) for name, document in documents_in(folder).items()
    ]
    assert_rows_equal(queries.validate_documents(spark, folder), expected)


def test_reject_log(spark, folder):
    expected = [
        (name, *row)
        for name, document in documents_in(folder).items()
        for row in document.rejects()
    ]
    assert_rows_equal(reject_log(spark, folder), expected)


def test_validation_errors(spark, folder):
    expected = [
        (name, *row)
        for name, document in documents_in(folder).items()
        for row in document.breaches
    ]
    assert_rows_equal(queries.validation_errors(spark, folder), expected)


def test_load_summary(spark, folder):
    file_count = len(documents_in(folder))
    loadable_docs = read_loadable_documents(folder).values()
    valid_innings = sum(len(doc.innings) for doc in loadable_docs)
    dropped_innings = sum(len(doc.dropped) for doc in loadable_docs)
    assert_rows_equal(
        queries.load_summary(spark, folder),
        [
            (
                file_count,
                len(loadable_docs),
                file_count - len(loadable_docs),
                valid_innings,
                dropped_innings,
            )
        ],
    )


def test_load_summary_with_empty_input(spark, empty_dir):
    assert_rows_equal(queries.load_summary(spark, empty_dir), [(0, 0, 0, 0, 0)])


def test_flatten_matches(spark, folder):
    actual = queries.flatten_matches(spark, folder).toArrow()
    match_ids = {uuid.UUID(match_id) for match_id in actual["match_id"].to_pylist()}
    assert len(match_ids) == actual.num_rows and {
        match_id.version for match_id in match_ids
    } == {3}
    columns = actual.schema.names[2:]
    expected = [
        (name, *map(document.match().get, columns))
        for name, document in read_loadable_documents(folder).items()
    ]
    assert_rows_equal(actual.drop_columns("match_id"), expected)


@pytest.mark.parametrize(
    "query, rows_of",
    [
        (queries.flatten_deliveries, plain_loader.Document.deliveries),
        (queries.extract_rosters, plain_loader.Document.roster),
        (queries.extract_all_wickets, plain_loader.Document.wickets),
    ],
)
def test_child_rows(spark, folder, query, rows_of):
    expected = [
        (name, *row)
        for name, document in read_loadable_documents(folder).items()
        for row in rows_of(document)
    ]
    assert_rows_equal(query(spark, folder), expected)


def test_find_duplicate_documents(spark, folder):
    originals, expected = {}, []
    for name, document in read_loadable_documents(folder).items():
        original = originals.setdefault(
            json.dumps([document.info, document.innings], sort_keys=True), name
        )
        expected += [(name, original)] * (name != original)
    assert_rows_equal(queries.find_duplicate_documents(spark, folder), expected)


def iter_nested_values(value, path):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, list):
        for item in value:
            yield from iter_nested_values(item, f"{path}[]")
    if isinstance(value, dict):
        for key, item in value.items():
            yield from iter_nested_values(
                item,
                f"{path}.{'*' if path in ('info.players', 'info.registry.people') else key}",
            )


def test_field_counts_by_path_and_type(spark, folder):
    occurrences, file_counts = Counter(), Counter()
    for document in documents_in(folder).values():
        root = plain_loader.parse_strict_json_object(document.body) or {}
        fields = [
            entry
            for key, value in root.items()
            for entry in iter_nested_values(value, key)
        ]
        occurrences.update(fields)
        file_counts.update(set(fields))
    assert_rows_equal(
        queries.document_field_census(spark, folder),
        [(*key, occurrences[key], file_counts[key]) for key in file_counts],
    )


def test_load_records_schema_violations(spark, folder):
    expected = []
    for name, document in documents_in(folder).items():
        for position, reason in document.rejects():
            path_prefix = {
                "invalid_info": "info.",
                "invalid_innings": f"innings.{position - 1}.",
            }.get(reason, "nowhere")
            violations = [
                violation
                for violation in document.breaches
                if violation[0].startswith(path_prefix)
            ] or [(None, None)]
            expected += [
                (name, position, reason, *violation, not document.reason)
                for violation in violations
            ]
    assert_rows_equal(ingest_with_breach_records(spark, folder), expected)


def index_rows_by_key(document: plain_loader.Document) -> dict[tuple, dict]:
    rows = {
        ("match", ""): {name: document.match().get(name) for name in MATCHES.columns}
    }
    for player_id, *values in document.roster():
        rows["roster", player_id] = dict(
            zip(("team", "player_name", "registry_id"), values)
        )
    delivery_counts = Counter()
    for _, innings_number, *values in document.deliveries():
        delivery_counts[innings_number] += 1
        rows["delivery", f"{innings_number}:{delivery_counts[innings_number]}"] = dict(
            zip(list(INNINGS.columns)[3:], values)
        )
    return rows


def test_diff_file_revisions(spark, sample_dir, tmp_path):
    def serialize(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    synthetic_landings = [
        make_landing(-index, "often.json", body, index % 97)
        for index, body in enumerate(make_single_field_mutations()[::7], 1)
    ]
    landings, latest, expected = (
        read_table_rows(sample_dir, "match_files")
        + synthetic_landings
        + synthetic_landings[:50],
        {},
        [],
    )
    for row in plain_loader.deduplicate_and_sort_landings(landings):
        document = plain_loader.Document(row["body"])
        name = row["file_name"]
        file_id = row["file_id"]
        if document.reason:
            continue
        previous_id, old_rows = latest.get(name, (None, {}))
        latest[name] = file_id, (new_rows := index_rows_by_key(document))
        for key in old_rows.keys() | new_rows.keys() if old_rows else [("match", "")]:
            if key in old_rows and key in new_rows:
                comparisons = [
                    (column, serialize(old_value), serialize(new_rows[key][column]))
                    for column, old_value in old_rows[key].items()
                ]
                for column, old_value, new_value in comparisons:
                    expected += [
                        (
                            file_id,
                            *key,
                            column,
                            name,
                            previous_id,
                            "changed",
                            old_value,
                            new_value,
                        )
                    ] * (old_value != new_value)
            else:
                change_type = "added" if key in new_rows else "removed"
                expected.append(
                    (file_id, *key, "", name, previous_id, change_type, None, None)
                )
    assert {row[6] for row in expected} == {"added", "removed", "changed"}
    assert_rows_equal(
        queries.diff_file_revisions(
            spark, odd_tables.write_data_folder(tmp_path, {LANDINGS: landings})
        ),
        expected,
    )


def test_chase_targets(spark):
    """In the base document, South scores 2 runs and North is the recorded winner."""
    mutations = [
        {
            "innings.1.target": {"overs": 34.2, "runs": 187},
            "info.outcome.method": "D/L",
        },
        {
            "innings.1.target": {"overs": "20", "runs": "+3"},
            "info.outcome": {"result": "tie"},
        },
        {
            "innings.1.target": {"overs": 50, "runs": 2.0},
            "innings.0.team": 5,
            "innings.0.target": {"runs": 9},
        },
        {"innings.1.target": {"overs": True, "runs": True}, "innings.1.overs": []},
        {"innings.1.target": {"runs": 9}, "info.toss": ABSENT},
        *(
            {"innings.1.target": invalid_target}
            for invalid_target in (
                None,
                5,
                [5],
                {},
                {"runs": None},
                {"runs": 2.5},
                {"runs": 2**31},
            )
        ),
    ]
    bodies = {str(index): changed(mutation) for index, mutation in enumerate(mutations)}
    bodies["1"] = bodies["1"].replace("target", "t\\u0061rget")
    assert_rows_equal(
        build_chase_targets(create_landings_df(spark, bodies)),
        [
            ("0", 2, "South", 187, 34.2, True, "D/L", 2, "lost", True),
            ("1", 2, "South", 3, None, None, None, 2, "tied", True),
            ("2", 1, "South", 2, 50.0, False, None, 2, "won", False),
            ("3", 2, "South", 1, None, None, None, 0, "tied", False),
        ],
    )
