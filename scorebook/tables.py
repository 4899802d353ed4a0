"""Schemas, keys and constraints for all input and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Parquet does not enforce its constraints; `scorebook.quality` validates them.

    The last four fields control the table's physical layout in a warehouse.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    partitioned_by: tuple[str, ...] = ()
    bucketed_by: str | None = None
    sorted_by: str | None = None
    looked_up_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def arrow_schema(self) -> pa.Schema:
        return to_arrow_schema(StructType.fromDDL(self.ddl))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """If `sorted_by` is set, rebalance `df` for well-sized files and sort each partition for data skipping."""
        return (
            df.hint("rebalance").sortWithinPartitions(self.sorted_by)
            if self.sorted_by
            else df
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that the optimiser can eliminate joins against it."""
        null_columns = ", ".join(
            f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


MATCHES = Table(
    "matches",
    {
        "match_id": "string",
        "balls_per_over": "int",
        "city": "string",
        "date": "string",
        "event_name": "string",
        "event_match_number": "int",
        "event_group": "string",
        "event_stage": "string",
        "gender": "string",
        "match_type": "string",
        "match_type_number": "int",
        "outcome_winner": "string",
        "outcome_by": "string",
        "outcome_method": "string",
        "outcome_result": "string",
        "outcome_eliminator": "string",
        "overs": "int",
        "player_of_match": "array<string>",
        "season": "string",
        "team_type": "string",
        "team_1": "string",
        "team_2": "string",
        "toss_winner": "string",
        "toss_decision": "string",
        "toss_uncontested": "boolean",
        "venue": "string",
        "created_at": "timestamp",
    },
    key=("match_id",),
    required=(
        "gender",
        "match_type",
        "season",
        "team_type",
        "team_1",
        "team_2",
        "toss_winner",
        "toss_decision",
    ),
    bucketed_by="match_id",
    sorted_by="date",
)

# One row per delivery. Sorting by innings_id ascending gives the order of play.
INNINGS = Table(
    "innings",
    {
        "innings_id": "bigint",
        "match_id": "string",
        "innings_number": "int",
        "team": "string",
        "over": "int",
        "ball": "int",
        "batter": "string",
        "bowler": "string",
        "non_striker": "string",
        "runs_batter": "int",
        "runs_extras": "int",
        "runs_total": "int",
        "runs_non_boundary": "boolean",
        "extras_byes": "int",
        "extras_legbyes": "int",
        "extras_noballs": "int",
        "extras_penalty": "int",
        "extras_wides": "int",
        "wicket_type": "string",
        "player_out": "string",
        "fielders": "array<string>",
        "declared": "boolean",
        "forfeited": "boolean",
        "super_over": "boolean",
        "created_at": "timestamp",
    },
    key=("innings_id",),
    required=("team", "batter", "bowler", "non_striker"),
    foreign_keys={"match_id": MATCHES},
    bucketed_by="match_id",
)

PLAYERS = Table(
    "players",
    {
        "player_id": "string",
        "player_name": "string",
        "registry_id": "string",
        "created_at": "timestamp",
    },
    key=("player_id",),
    required=("player_name",),
    looked_up_by="player_id",
)

MATCH_PLAYERS = Table(
    "match_players",
    {
        "match_id": "string",
        "player_id": "string",
        "team": "string",
        "created_at": "timestamp",
    },
    key=("match_id", "player_id"),
    required=("team",),
    foreign_keys={"match_id": MATCHES, "player_id": PLAYERS},
)

OFFICIALS = Table(
    "officials",
    {
        "match_id": "string",
        "official_name": "string",
        "role": "string",
        "created_at": "timestamp",
    },
    key=("match_id", "official_name", "role"),
    foreign_keys={"match_id": MATCHES},
    looked_up_by="match_id",
)

CORE_TABLES = (MATCHES, INNINGS, PLAYERS, MATCH_PLAYERS, OFFICIALS)

_FILE_VERSION = {
    "file_name": "string",
    "file_id": "bigint",
    "landed_at": "timestamp",
    "body_sha256": "string",
}

# Lineage: the source file and file version of each match.
MATCH_SOURCES = Table(
    "match_sources",
    {"match_id": "string", **_FILE_VERSION, "created_at": "timestamp"},
    key=("match_id",),
    looked_up_by="file_name",
)

# Rejected input and its schema violations. An innings_position of 0 refers to a whole file or archive.
REJECTS = Table(
    "rejects",
    {
        **_FILE_VERSION,
        "innings_position": "int",
        "reason": "string",
        "breaches": "array<struct<path: string, problem: string>>",
        "created_at": "timestamp",
    },
    key=("file_name", "body_sha256", "innings_position"),
    looked_up_by="file_name",
)

# One row each time a load rejects a file version that differs from the file's last rejected version.
REJECTED_FILES = Table(
    "rejected_files",
    {**_FILE_VERSION, "created_at": "timestamp"},
    key=("file_name", "created_at"),
    looked_up_by="file_name",
)

# Matches whose previous rows were removed by a load.
REPLACED_MATCHES = Table("replaced_matches", {"match_id": "string"})

# One row each time a file lands in the input folder.
LANDINGS = Table(
    "match_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "body": "string",
    },
)

# One row per downloaded ZIP archive.
ARCHIVES = Table(
    "match_archives",
    {
        "archive_id": "bigint",
        "archive_name": "string",
        "fetched_at": "timestamp",
        "content": "binary",
    },
    key=("archive_id",),
)

# One row per file in an archive.
ARCHIVE_MEMBERS = Table(
    "archive_members",
    {
        "archive_id": "bigint",
        "archive_name": "string",
        "fetched_at": "timestamp",
        "entry_number": "int",
        "member_name": "string",
        "content": "binary",
    },
    key=("archive_id", "entry_number"),
)
