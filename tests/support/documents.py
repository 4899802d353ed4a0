"""Match documents for tests. All documents and their corrupted variants are synthetic."""

from __future__ import annotations

import copy
import io
import json
import warnings
import zipfile
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorebook.tables import LANDINGS, Table

START_TIME = datetime(2021, 3, 1, tzinfo=timezone.utc)
ABSENT = object()


def _make_delivery(
    batter: str,
    bowler: str,
    non_striker: str,
    batter_runs: int,
    extra_runs: int = 0,
    **fields,
) -> dict:
    runs = {
        "batter": batter_runs,
        "extras": extra_runs,
        "total": batter_runs + extra_runs,
    }
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": non_striker,
        "runs": runs,
        **fields,
    }


_TWO_WICKETS = [
    {
        "kind": "run out",
        "player_out": "Ada",
        "fielders": [{"name": "Sam", "substitute": True}],
    },
    {"kind": "retired out", "player_out": "Bea"},
]

MATCH = {
    "meta": {"revision": 1},
    "info": {
        "dates": ["2019-12-31", "2020-01-01"],
        "event": {"name": "Harbour Cup", "match_number": 3},
        "gender": "female",
        "match_type": "ODI",
        "match_type_number": 77,
        "officials": {"umpires": ["Uma", "Una"], "match_referees": ["Rae"]},
        "outcome": {"winner": "North", "by": {"runs": 12}},
        "overs": 50,
        "player_of_match": ["Ada"],
        "players": {"North": ["Ada", "Bea"], "South": ["Cat", "Dee"]},
        "registry": {"people": {"Ada": "a1", "Bea": "", "Cat": "c3", "Uma": "u9"}},
        "season": 2019,
        "team_type": "international",
        "teams": ["North", "South"],
        "toss": {"decision": "bat", "winner": "North"},
    },
    "innings": [
        {
            "team": "North",
            "overs": [
                {
                    "over": 0,
                    "deliveries": [
                        _make_delivery("Ada", "Cat", "Bea", 4),
                        _make_delivery("Ada", "Cat", "Bea", 0, 2, extras={"wides": 2}),
                        _make_delivery(
                            "Ada", "Cat", "Bea", 6, 1, extras={"noballs": 1}
                        ),
                        _make_delivery("Ada", "Cat", "Bea", 1, wickets=_TWO_WICKETS),
                    ],
                }
            ],
        },
        {
            "team": "South",
            "overs": [
                {
                    "over": 0,
                    "deliveries": [
                        _make_delivery("Cat", "Ada", "Dee", 1),
                        _make_delivery("Dee", "Ada", "Cat", 0, 1, extras={"wides": 1}),
                    ],
                }
            ],
        },
    ],
}

MATCH_TEXT = json.dumps(MATCH)
WICKET_DELIVERY_PATH = "innings.0.overs.0.deliveries.3"

# Raw JSON values to substitute at every path in the document.
_EDGE_CASE_VALUES = (
    *(
        "null",
        "true",
        "false",
        "0",
        "1",
        "2",
        "-7",
        "1.0",
        "2.5",
        "1e0",
        "3e2",
        "1e400",
        "-0.0",
    ),
    *("2147483647", "2147483648", "-2147483649", "123456789012345678901234567890"),
    *(
        str(10**37 + 5),
        str(10**40 + 1),
        str(-(10**400)),
        f'"{10**37 + 5}"',
        f'"\\" {10**40}"',
    ),
    *(
        '""',
        '"x"',
        '"3"',
        '"+03"',
        '"-0"',
        '" 3"',
        '"3\\n"',
        '"3.0"',
        '"٣"',
        '"9999999999"',
        f'"{"7" * 45}"',
    ),
    *('"ON"', '"off"', '"Y"', '"true"', '"yes "', '"{}"', '"Île \\"A\\""'),
    *(
        "[]",
        "[null]",
        '["x"]',
        "[1]",
        "[{}]",
        "[[]]",
        "{}",
        '{"k": null}',
        '{"k": 1}',
        '{"k": ["x"]}',
        '{"k": {}}',
    ),
)
_UNSET_FIELD_PATHS = (
    *(
        "info.balls_per_over",
        "info.city",
        "info.venue",
        "info.event.group",
        "info.toss.uncontested",
    ),
    *(
        "info.outcome.method",
        "info.outcome.by.innings",
        "innings.0.declared",
        "innings.1.super_over",
    ),
    *(f"{WICKET_DELIVERY_PATH}.extras", f"{WICKET_DELIVERY_PATH}.runs.non_boundary"),
)


def changed(overrides: Mapping[str, object]) -> str:
    """Return MATCH as JSON with the value at each dotted path replaced, or removed if the override is ABSENT."""
    document = copy.deepcopy(MATCH)
    for path, value in overrides.items():
        *parent_keys, leaf_key = (
            int(segment) if segment.isdigit() else segment
            for segment in path.split(".")
        )
        parent = reduce(getitem, parent_keys, document)
        if value is ABSENT:
            del parent[leaf_key]
        else:
            parent[leaf_key] = value
    return json.dumps(document)


def _iter_json_paths(value, prefix: str = "") -> Iterator[str]:
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, child in children:
        yield f"{prefix}{key}"
        yield from _iter_json_paths(child, f"{prefix}{key}.")


def make_single_field_mutations() -> list[str]:
    """Return every variant of MATCH with one field removed or set to an edge-case value."""
    bodies = [changed({path: ABSENT}) for path in _iter_json_paths(MATCH)]
    for path in (*_iter_json_paths(MATCH), *_UNSET_FIELD_PATHS):
        template = changed({path: "<here>"})
        bodies += [template.replace('"<here>"', value) for value in _EDGE_CASE_VALUES]
    return bodies


def make_edge_case_bodies() -> list[str | None]:
    """Return bodies covering JSON syntax edge cases, duplicate keys and multiple errors in one document."""
    text = MATCH_TEXT
    return [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            "{}",
            "[]",
            "<html></html>",
            text[:-1],
            text[:200],
            f"[{text}]",
        ),
        *(
            f" \n{text}\r\n\t",
            f"﻿{text}",
            f"{text} x",
            f"{text}{text}",
            f"{text},{text}",
            f"{text}]",
            f"{text}}}",
        ),
        *(
            f'{text}], "parts": [{{}}, {text}',
            f'{text}, {{"seal": 0}}]}} x',
            f"{text} // note",
            f"{text}\x00",
        ),
        text.replace('"meta"', "'meta'"),
        text.replace('"meta"', "meta"),
        text.replace('"meta"', '"seal"'),
        text.replace('"meta"', '"unread"'),
        text.replace('"info"', '"Info"'),
        text.replace('"team"', '"te\\u0061m"'),
        *(
            text.replace('"revision": 1', f'"revision": {raw}')
            for raw in ("NaN", "-Infinity", "01", "1,", ".5", "+1")
        ),
        *(
            text.replace('"revision": 1', f'"revision": "{raw}"')
            for raw in ("\t", "\\q", "\\u12")
        ),
        text.replace(
            '"revision": 1', f'"deep": {"[" * 60}{"]" * 60}, "": {{"a.b": 1}}'
        ),
        text.replace('"gender"', '"gender": 5, "gender"'),
        text.replace('"match_type":', '"gender": 5, "match_type":'),
        text.replace('"meta"', '"info": 5, "innings": null, "meta"'),
        text.replace('"bowler"', '"bowler": null, "bowler"'),
        text.replace('"non_striker"', '"bowler": null, "non_striker"', 1),
        text.replace('"runs": {', '"runs": {"non_boundary": true}, "runs": {'),
        text.replace('"Ada": "a1"', '"Ada": "c3", "Ada": "a1"'),
        text.replace('"South": ["Cat", "Dee"]', '"South": ["Ada"], "South": ["Cat"]'),
        text.replace(
            '{"runs": 12}',
            '{"runs": "x", "innings": 1.0, "a\\"b": true, "runs": "+12"}',
        ),
        changed({"innings.0.team": ABSENT, "innings.1.team": ABSENT}),
        changed({"innings.0.team": 1, "innings.0.overs.0.over": 2**40}),
        changed({"innings.0.team": 1, "innings.1.overs.0.over": 2**40}),
        changed({"innings.0.team": 1, "innings.1": 5, "info.city": 7}),
        changed({"info.teams": [], "innings.0.team": 1}),
        changed({"info.players.South": ["Bea"]}),
        changed({"info.players.South": ["a1"]}),
        changed(
            {
                "info.officials.umpires": ["Rae", "Rae"],
                "info.teams": ["North", "South", "West"],
            }
        ),
        changed(
            {
                "info.players.North": ["A Ada"],
                "info.registry.people": {"A Ada": "a1", "Cat": "c4"},
            }
        ),
    ]


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_landing(
    file_id: int, file_name: str, body: str | None, hours: float | None = None
) -> dict:
    landed_at = START_TIME + timedelta(hours=file_id if hours is None else hours)
    return {
        "file_id": file_id,
        "file_name": file_name,
        "landed_at": landed_at,
        "body": body,
    }


_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of `table`, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def create_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def create_landings_df(
    spark: SparkSession, bodies: Mapping[str, str | None]
) -> DataFrame:
    return create_df(
        spark,
        LANDINGS,
        [make_landing(file_id, *entry) for file_id, entry in enumerate(bodies.items())],
    )
