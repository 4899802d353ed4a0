"""Small synthetic tables that consist mostly of edge cases, including deliberately corrupted files."""

from __future__ import annotations

import random
import zipfile
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from scorebook.tables import (
    ARCHIVES,
    CORE_TABLES,
    INNINGS,
    LANDINGS,
    MATCH_PLAYERS,
    MATCHES,
    OFFICIALS,
    PLAYERS,
    Table,
)
from tests.support.documents import (
    MATCH_TEXT,
    START_TIME,
    create_arrow_table,
    changed,
    make_landing,
    make_edge_case_bodies,
    make_single_field_mutations,
    make_zip,
)

MAX_INT32 = 2**31 - 1
TEAMS = ("North", "north", "North ", "South", "Île", "unknown", "", "￮", "\U0001f3cf")
NAMES = ("Ada", "ada", "Ada ", "Bea", "Cat", "Zoë", "", "￮", "\U0001f3cf")
VALID_DATES = (
    "2018-12-31",
    "2019-01-01",
    "2019-06-15",
    "2019-12-31",
    "2020-01-01",
    "2020-02-29",
    "2020-06-14",
    "0001-01-01",
)
INVALID_DATES = (
    "tbc",
    "",
    "2019-02-30",
    "2019-7-4",
    "2019/05/03",
    " 2019-05-03",
    "2019-05-03\n",
    "0000-01-01",
    "2019-12-31T1",
)
MARGINS = (
    *(
        None,
        "",
        "{}",
        "12",
        "[1]",
        "runs",
        '{"runs": 5',
        '{"runs": 900} x',
        "{'runs': 901}",
        '{"Runs": 902}',
    ),
    *(
        '{"runs": "903"}',
        '{"runs": 904.0}',
        '{"runs": true}',
        '{"runs": null}',
        '{"runs": -3}',
        '{"wickets": 4}',
    ),
    *(
        '{"runs": 5000000000}',
        '{"runs": 7, "wickets": 2}',
        '{"innings": null, "runs": 905}',
        ' {"runs":12} ',
    ),
)
WICKET_KINDS = (
    "bowled",
    "caught",
    "caught and bowled",
    "stumped",
    "run out",
    "retired hurt",
    "retired not out",
    "Bowled",
)
TIME_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (-1, 0, 1)
    for micros in (-1, 0, 1)
]


def write_data_folder(data_dir: Path, tables: Mapping[Table, list[dict]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for table in (*CORE_TABLES, LANDINGS, ARCHIVES):
        name = f"stored_{table.name}" if table in CORE_TABLES else table.name
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_tables(seed: int = 1) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    matches = [_generate_match(rng) for _ in range(260)]
    matches += [
        {**rng.choice(matches[:12]), "match_id": _id(rng), "created_at": START_TIME}
        for _ in range(20)
    ]
    missing_matches = [_generate_match(rng) for _ in range(5)]
    players = [
        {
            "player_id": f"p{index}",
            "player_name": name,
            "registry_id": rng.choice((None, "", "r")),
            "created_at": START_TIME,
        }
        for index, name in enumerate(NAMES + NAMES[:4])
    ]
    players.append(
        {
            "player_id": "a1",
            "player_name": "Old Ada",
            "registry_id": "a1",
            "created_at": START_TIME,
        }
    )

    def generate_child_rows(n_rows: int, **column_choices) -> list[dict]:
        rows = []
        for match in rng.choices(matches[5:] + missing_matches, k=n_rows):
            row = {
                column: rng.choice(values) for column, values in column_choices.items()
            }
            row["team"] = rng.choice(
                (match["team_1"], match["team_1"], match["team_2"], None)
            )
            rows.append(
                {**row, "match_id": match["match_id"], "created_at": START_TIME}
            )
        return rows

    return {
        MATCHES: matches,
        INNINGS: _generate_deliveries(rng, matches + missing_matches),
        PLAYERS: players,
        MATCH_PLAYERS: generate_child_rows(
            900, player_id=[f"p{index}" for index in range(16)]
        )
        + generate_child_rows(200, player_id=[f"q{index}" for index in range(150)]),
        OFFICIALS: generate_child_rows(
            500, official_name=(*NAMES[:4], None), role=("umpire", "tv_umpire", None)
        ),
        LANDINGS: _generate_landings(rng),
        ARCHIVES: _generate_archives(),
    }


def _id(rng: random.Random) -> str:
    return f"{rng.getrandbits(40):010x}"


def _generate_match(rng: random.Random) -> dict:
    def sample_or_none(*values):
        return rng.choice(values) if rng.random() < 0.2 else None

    teams = rng.choices(TEAMS, weights=(8, 1, 1, 8, 3, 1, 1, 1, 1), k=2)
    return {
        "match_id": _id(rng),
        "balls_per_over": rng.choice((6, 6, 3, 1, 0, MAX_INT32)),
        "date": rng.choice(VALID_DATES * 4 + INVALID_DATES),
        "event_name": rng.choice(("Cup", "cup", None)),
        "gender": rng.choice(("male", "female") * 4 + ("Male", "", "a/b=c%20")),
        "match_type": rng.choice(("ODI", "T20")),
        "outcome_winner": rng.choice((*teams * 4, None, "West")),
        "outcome_by": rng.choice(MARGINS),
        "outcome_method": sample_or_none("D/L", "d/l", "DLS", "Revised (D/L)", ""),
        "outcome_result": sample_or_none("tie", "draw", "no result", ""),
        "overs": rng.choice((5, 5, 3, 1, 0, None, MAX_INT32)),
        "player_of_match": rng.choice(
            (None, rng.choices((*NAMES, None), k=rng.randrange(4)))
        ),
        "season": rng.choice(("2019", "2019/20")),
        "team_type": "club",
        "team_1": teams[0],
        "team_2": teams[1],
        "toss_winner": rng.choice(teams),
        "toss_decision": rng.choice(("bat", "Bat", "field")),
        "toss_uncontested": sample_or_none(True, False),
        "venue": rng.choice(("Oval", "oval", "x" * 3000, None)),
        "created_at": START_TIME + timedelta(days=rng.randrange(3)),
    }


def _generate_deliveries(rng: random.Random, matches: list[dict]) -> list[dict]:
    """Generate shuffled delivery rows for the given matches.

    IDs start negative and have occasional large gaps, so most innings span several blocks of the play order.
    """

    def sample_or_none(probability: float, *values):
        return rng.choice(values) if rng.random() < probability else None

    rows, innings_id = [], -(2**24)
    for match in matches:
        for innings_number in rng.choice(
            ([], [1], [2], [1, 2], [1, 2], [1, 2], [2, 1, 2], [1, 2, 3])
        ):
            batters = rng.choices(NAMES, k=2)
            bowler = rng.choice(NAMES)
            first_over = rng.choice(
                (0, 0, 0, 0, -2, 2**16 - 3, MAX_INT32 - 9, -MAX_INT32 - 1)
            )
            for delivery_index in range(rng.randrange(1, 22)):
                innings_id += rng.choice((1, 1, 1, 2, 2**19, 2**21))
                batters = (
                    [rng.choice(NAMES), batters[1]]
                    if rng.random() < 0.2
                    else rng.sample(batters, 2)
                )
                runs = (
                    rng.choice((0, 0, 0, 0, 1, 1, 2, 4, 4, 6, 30, 70, -25))
                    if rng.random() < 0.99
                    else MAX_INT32
                )
                extras = {
                    f"extras_{kind}": sample_or_none(0.1, 0, 1, 1, -1, MAX_INT32)
                    for kind in ("byes", "noballs", "wides")
                }
                wicket_type = sample_or_none(0.4, *WICKET_KINDS)
                rows.append(
                    {
                        "innings_id": innings_id,
                        "match_id": match["match_id"],
                        "innings_number": innings_number,
                        "team": sample_or_none(0.1, "West")
                        or match["team_1" if innings_number == 1 else "team_2"],
                        "over": first_over
                        + delivery_index // 3
                        + (sample_or_none(0.05, 1, 3) or 0),
                        "ball": sample_or_none(0.1, 1, 65, -63, 63, 64)
                        or delivery_index % 3 + 1,
                        "batter": batters[0],
                        "bowler": sample_or_none(0.2, *NAMES) or bowler,
                        "non_striker": batters[1],
                        "runs_batter": runs,
                        "runs_extras": sample_or_none(0.2, 1, MAX_INT32) or 0,
                        "runs_total": sample_or_none(0.05, 3, -1) or runs,
                        "runs_non_boundary": sample_or_none(0.2, True, False),
                        **extras,
                        "wicket_type": wicket_type,
                        "player_out": sample_or_none(
                            0.9 if wicket_type else 0.05, *batters, "Stranger"
                        ),
                        "fielders": rng.choices((*NAMES, None), k=rng.randrange(4)),
                        "super_over": sample_or_none(0.1, True, False),
                        "created_at": match["created_at"] + rng.choice(TIME_OFFSETS),
                    }
                )
    rng.shuffle(rows)
    return rows


def _generate_landings(rng: random.Random) -> list[dict]:
    bodies = make_edge_case_bodies() + rng.sample(make_single_field_mutations(), 150)
    rng.shuffle(bodies)
    rows = [
        make_landing(100 + index, f"{index}.json", body, hours=index * 12)
        for index, body in enumerate(bodies)
    ]
    revised = changed(
        {
            "info.venue": "New Ground",
            "innings.1.overs": [],
            "info.players.South": ["Eve"],
        }
    )
    return rows + [
        *(
            make_landing(1, "revised.json", MATCH_TEXT),
            make_landing(2, "revised.json", revised),
        ),
        *(
            make_landing(3, "mended.json", "{"),
            make_landing(4, "mended.json", MATCH_TEXT),
            make_landing(4, "mended.json", MATCH_TEXT),
        ),
        *(
            make_landing(5, "broken.json", MATCH_TEXT),
            make_landing(6, "broken.json", revised),
            make_landing(7, "broken.json", None),
        ),
        *(
            make_landing(9, "tied.json", revised, hours=-1e-6),
            make_landing(8, "tied.json", MATCH_TEXT, hours=-1e-6),
        ),
        *(
            make_landing(10, "late.json", revised, hours=5),
            make_landing(11, "late.json", MATCH_TEXT, hours=4),
        ),
        *(
            make_landing(20 + index, file_name, MATCH_TEXT)
            for index, file_name in enumerate(
                (
                    "_under.json",
                    ".dot.json",
                    "a b+c%41.json",
                    "[x]{y}*.json",
                    "1.JSON",
                    "old/1.json",
                    "year=1/2.json",
                )
            )
        ),
    ]


def _generate_archives() -> list[dict]:
    revised = changed({"innings.1.overs": []})
    uncompressed_zip = make_zip(
        ("twice.json", "first copy"),
        ("twice.json", MATCH_TEXT),
        method=zipfile.ZIP_STORED,
    )
    contents = [
        make_zip(
            ("a.json", MATCH_TEXT),
            ("b.json", MATCH_TEXT),
            ("README.txt", "notes"),
            ("old/", ""),
            ("old/c.json", ""),
        ),
        make_zip(
            ("b.json", "{"),
            ("b.json", revised),
            ("empty.json", ""),
            ("é.json", changed({"info.teams": ["North"]})),
        ),
        make_zip(("latin.json", MATCH_TEXT.replace("Cup", "Cüp").encode("latin-1"))),
        make_zip(),
        None,
        b"",
        b"not an archive",
        make_zip(("cut.json", MATCH_TEXT))[:-30],
        uncompressed_zip.replace(b"first copy", b"first c0py"),
    ]
    return [
        {
            "archive_id": archive_id,
            "archive_name": "all.zip",
            "fetched_at": START_TIME,
            "content": content,
        }
        for archive_id, content in enumerate(contents)
    ]
