"""Pure-Python reference implementation of the document rules. Shares no code with the library."""

from __future__ import annotations

import io
import json
import re
import zipfile
import zlib
from dataclasses import dataclass, field

# Schema notation: a key ending in ! is required, one ending in =n defaults to n, and * matches any map key.
_STRING_LIST_SCHEMA = [str]
INFO_SCHEMA = {
    "balls_per_over=6": int,
    "dates!": _STRING_LIST_SCHEMA,
    "event": {"name!": str, "match_number": int, "group": str, "stage": str},
    "officials": dict.fromkeys(
        ("match_referees", "reserve_umpires", "tv_umpires", "umpires"),
        _STRING_LIST_SCHEMA,
    ),
    "outcome!": {
        "by": {"*": "whole"},
        **dict.fromkeys(("winner", "method", "result", "eliminator"), str),
    },
    "overs": int,
    "player_of_match": _STRING_LIST_SCHEMA,
    "players!": {"*": _STRING_LIST_SCHEMA},
    "registry!": {"*": {"*": str}},
    "season!": "season",
    "teams!": _STRING_LIST_SCHEMA,
    "toss!": {"decision!": str, "winner!": str, "uncontested": bool},
    **dict.fromkeys(("city", "venue", "gender!", "match_type!", "team_type!"), str),
}
EXTRAS = ("byes", "legbyes", "noballs", "penalty", "wides")
INNINGS_FLAGS = ("declared", "forfeited", "super_over")
_DELIVERY_SCHEMA = {
    **dict.fromkeys(("batter!", "bowler!", "non_striker!"), str),
    "runs!": {"batter=0": int, "extras=0": int, "total=0": int, "non_boundary": bool},
    "extras": dict.fromkeys(EXTRAS, int),
    "wickets": [
        {
            "kind!": str,
            "player_out!": str,
            "fielders": [{"name!": str, "substitute": bool}],
        }
    ],
}
INNINGS_SCHEMA = {
    "team!": str,
    "overs!": [{"over!": int, "deliveries!": [_DELIVERY_SCHEMA]}],
    **dict.fromkeys(INNINGS_FLAGS, bool),
}
_BOOLEAN_STRINGS = dict.fromkeys("0 f n no off false".split(), False) | dict.fromkeys(
    "1 t y yes on true".split(), True
)


def _convert_scalar(value, target_type):
    """Coerce a scalar to the target type, or return None if it cannot be coerced."""
    if isinstance(value, (list, dict)):
        return None
    if target_type is bool:
        return (
            _BOOLEAN_STRINGS.get(value.lower())
            if isinstance(value, str)
            else {0: False, 1: True}.get(value)
        )
    if isinstance(value, str):
        return (
            value
            if target_type in (str, "season")
            else int(value) if re.fullmatch("[+-]?[0-9]+", value) else None
        )
    if target_type is str or isinstance(value, float) and not value.is_integer():
        return None
    return str(int(value)) if target_type == "season" else int(value)


def _convert(value, schema, path: str, errors: list):
    if value is None:
        return errors.append((path, "null"))
    if isinstance(schema, (list, dict)) and not isinstance(value, type(schema)):
        return errors.append((path, "wrong_type"))
    if isinstance(schema, list):
        return [
            _convert(item, schema[0], f"{path}.{index}", errors)
            for index, item in enumerate(value)
        ]
    if isinstance(schema, dict) and "*" in schema:
        return {
            key: _convert(item, schema["*"], f"{path}.{key}", errors)
            for key, item in value.items()
        }
    if isinstance(schema, dict):
        record = {}
        for field_spec, field_schema in schema.items():
            key, modifier = re.fullmatch(r"(\w+)(.*)", field_spec).groups()
            if key in value and (modifier or value[key] is not None):
                record[key] = _convert(
                    value[key], field_schema, f"{path}.{key}", errors
                )
            elif modifier == "!":
                errors.append((f"{path}.{key}", "missing"))
            elif modifier:
                record[key] = int(modifier[1:])
        return record
    converted = _convert_scalar(value, schema)
    if converted is None:
        errors.append((path, "wrong_type"))
    elif schema is int and not -(2**31) <= converted < 2**31:
        errors.append((path, "overflow"))
    return converted


def parse_strict_json_object(body: str | None) -> dict | None:
    try:
        root = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return root if isinstance(root, dict) else None


@dataclass
class Document:
    """The result of parsing, validating and type-coercing one match file."""

    body: str | None
    reason: str | None = None
    info: dict | None = None
    innings: list = field(default_factory=list)
    dropped: list = field(default_factory=list)
    breaches: list = field(default_factory=list)
    overflows: bool = False

    def __post_init__(self):
        root = parse_strict_json_object(self.body)
        if root is None:
            self.reason = "malformed_document"
            return
        info = root.get("info", {})
        innings = root.get("innings", [])
        if isinstance(root.get("info"), dict):
            self.info = self._check(info, INFO_SCHEMA, "info")
        for index, element in enumerate(innings if isinstance(innings, list) else []):
            converted = (
                self._check(element, INNINGS_SCHEMA, f"innings.{index}")
                if isinstance(element, dict)
                else None
            )
            if converted:
                self.innings.append(converted)
            else:
                self.dropped.append(index + 1)
        self.reason = self._outer_fault(info, innings)
        if self.reason:
            self.dropped = []
        elif not self.innings:
            self.reason = "no_valid_innings"
        elif self.overflows or len({player[0] for player in self.roster()}) < len(
            self.roster()
        ):
            self.reason = "constraint_violation"

    def _check(self, value: dict, schema: dict, path: str) -> dict | None:
        errors = []
        converted = _convert(value, schema, path, errors)
        violations = [error for error in errors if error[1] != "overflow"]
        self.breaches += violations
        self.overflows |= bool(errors and not violations)
        return None if violations else converted

    def _outer_fault(self, info, innings) -> str | None:
        if not isinstance(info, dict):
            return "malformed_document"
        if not all(map(info.get, ("teams", "dates"))):
            return "missing_teams_or_dates"
        if not info.get("match_type"):
            return "missing_match_type"
        if not self.info:
            return "invalid_info"
        is_well_formed = isinstance(innings, list) and all(
            isinstance(element, dict) for element in innings
        )
        return None if is_well_formed else "malformed_document"

    def verdict(self) -> tuple:
        if self.reason not in (None, "constraint_violation"):
            return False, None, None, None
        return (
            True,
            "|".join(self.info["teams"]),
            "|".join(self.info["dates"]),
            len(self.innings),
        )

    def rejects(self) -> list[tuple]:
        return [(0, self.reason)] * bool(self.reason) + [
            (position, "invalid_innings") for position in self.dropped
        ]

    def match(self) -> dict:
        info = self.info
        row = {
            key: info.get(key)
            for key in (
                "balls_per_over",
                "city",
                "gender",
                "match_type",
                "overs",
                "venue",
            )
        }
        for section in ("event", "outcome", "toss"):
            row |= {
                f"{section}_{key}": value
                for key, value in info.get(section, {}).items()
            }
        row["outcome_by"] = (
            json.dumps(row["outcome_by"], ensure_ascii=False)
            if row.get("outcome_by")
            else None
        )
        row["team_1"], row["team_2"] = [*info["teams"], "unknown"][:2]
        row["player_of_match"] = (
            "|".join(info["player_of_match"]) if "player_of_match" in info else None
        )
        return row | {
            "date": info["dates"][0],
            "season": info["season"],
            "team_type": info["team_type"],
        }

    def roster(self) -> list[tuple]:
        people = self.info["registry"].get("people", {})
        rosters = self.info["players"].items()
        return [
            (people.get(name) or name, team, name, people.get(name))
            for team, names in rosters
            for name in names
        ]

    def officials(self) -> set[tuple]:
        return {
            (name, roles[:-1])
            for roles, names in self.info.get("officials", {}).items()
            for name in names
        }

    def _balls(self) -> list[tuple]:
        return [
            (innings_number, innings, over["over"], ball, delivery)
            for innings_number, innings in enumerate(self.innings, 1)
            for over in innings["overs"]
            for ball, delivery in enumerate(over["deliveries"], 1)
        ]

    def deliveries(self) -> list[tuple]:
        rows = []
        for delivery_seq, (innings_number, innings, over, ball, delivery) in enumerate(
            self._balls(), 1
        ):
            wicket = (delivery.get("wickets") or [{}])[0]
            rows.append(
                (delivery_seq, innings_number, innings["team"], over, ball)
                + tuple(map(delivery.get, ("batter", "bowler", "non_striker")))
                + tuple(
                    map(
                        delivery["runs"].get,
                        ("batter", "extras", "total", "non_boundary"),
                    )
                )
                + tuple(map(delivery.get("extras", {}).get, EXTRAS))
                + tuple(map(wicket.get, ("kind", "player_out")))
                + ("|".join(fielder["name"] for fielder in wicket.get("fielders", [])),)
                + tuple(map(innings.get, INNINGS_FLAGS))
            )
        return rows

    def wickets(self) -> list[tuple]:
        return [
            (
                delivery_seq,
                wicket_seq,
                fielder_seq,
                innings_number,
                wicket["kind"],
                wicket["player_out"],
                *map(fielder.get, ("name", "substitute")),
            )
            for delivery_seq, (innings_number, _, _, _, delivery) in enumerate(
                self._balls(), 1
            )
            for wicket_seq, wicket in enumerate(delivery.get("wickets", []), 1)
            for fielder_seq, fielder in list(enumerate(wicket.get("fielders", []), 1))
            or [(0, {})]
        ]

    def totals(self) -> tuple:
        """Return the total roster rows, deliveries, runs and wicket-taking deliveries."""
        balls = [ball[-1] for ball in self._balls()]
        runs = sum(ball["runs"]["total"] for ball in balls)
        return (
            len(self.roster()),
            len(balls),
            runs,
            sum(bool(ball.get("wickets")) for ball in balls),
        )

    def digest(self) -> tuple:
        return *map(self.match().get, ("date", "team_1", "team_2")), *self.totals()


def is_document(name: str) -> bool:
    return name.endswith(".json") and "/" not in name


def deduplicate_and_sort_landings(landings: list[dict]) -> list[dict]:
    rows_by_file_id = {
        row["file_id"]: row for row in landings if is_document(row["file_name"])
    }
    return sorted(
        rows_by_file_id.values(), key=lambda row: (row["landed_at"], row["file_id"])
    )


def get_latest_documents(landings: list[dict]) -> dict[str, Document]:
    latest = {
        row["file_name"]: row["body"] for row in deduplicate_and_sort_landings(landings)
    }
    return {name: Document(latest[name]) for name in sorted(latest)}


def loadable(documents: dict[str, Document]) -> dict[str, Document]:
    return {
        name: document for name, document in documents.items() if not document.reason
    }


def entries(content: bytes | None) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]
    except (zipfile.BadZipFile, zlib.error):
        return None


def get_latest_archive_documents(archives: list[dict]) -> dict[str, Document]:
    latest = {}
    for archive in sorted(
        archives, key=lambda row: (row["fetched_at"], row["archive_id"])
    ):
        latest.update(entries(archive["content"]) or [])
    return {
        name: Document(_decode_utf8(content))
        for name, content in latest.items()
        if is_document(name)
    }


def _decode_utf8(content: bytes) -> str | None:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def get_body_history(landings: list[dict]) -> dict[str, list[str]]:
    """Map each file name to its bodies in landing order."""
    bodies = {}
    for row in deduplicate_and_sort_landings(landings):
        bodies.setdefault(row["file_name"], []).append(row["body"] or "")
    return bodies


def get_versions_until_loadable(bodies: list[str]) -> dict[int, Document]:
    """Return distinct versions up to and including the first loadable one, keyed by first landing number (1-based)."""
    versions = {}
    for body in dict.fromkeys(bodies):
        versions[bodies.index(body) + 1] = document = Document(body)
        if not document.reason:
            break
    return versions


def build_error_records(bodies: list[str]) -> list[tuple]:
    """Build (first landing, innings position, reason, path, problem, status) records from a file's body history."""
    versions = get_versions_until_loadable(bodies)
    records = []
    for first_landing, document in versions.items():
        if not all(version.reason for version in versions.values()):
            status = "mended" if document.reason else "loaded"
        else:
            status = "current" if document.body == bodies[-1] else "superseded"
        for position, reason in document.rejects():
            path_prefix = {
                "invalid_info": "info.",
                "invalid_innings": f"innings.{position - 1}.",
            }.get(reason)
            violations = [
                violation
                for violation in document.breaches
                if path_prefix and violation[0].startswith(path_prefix)
            ]
            records += [
                (first_landing, position, reason, *violation, status)
                for violation in violations or [(None, None)]
            ]
    return records
