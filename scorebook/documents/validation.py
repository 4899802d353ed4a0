"""Validation results for parsed documents: what a load accepts, what it rejects and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from scorebook.documents.flatten import OFFICIAL_ROLES
from scorebook.documents.parsing import INVALID_INNINGS, loadable
from scorebook.operators.groups import with_group_totals
from scorebook.warehouse.scratch import checkpoint_reliably


def verdicts(documents_df: DataFrame) -> DataFrame:
    """Return each file's validation status and, for valid files, the teams, dates and valid innings count."""
    return documents_df.selectExpr(
        "file_name",
        "valid",
        "if(valid, array_join(info.teams, '|'), NULL) AS teams",
        "if(valid, array_join(info.dates, '|'), NULL) AS dates",
        "if(valid, size(innings), NULL) AS valid_innings",
    )


def compute_document_stats(documents_df: DataFrame) -> DataFrame:
    """Return per-file counts of players, officials, innings, overs, deliveries, wickets and runs, and the last batter."""
    official_count_sql = " + ".join(
        f"zeroifnull(array_size(info.officials.{role}s))" for role in OFFICIAL_ROLES
    )
    return documents_df.withColumn(
        "balls", expr("flatten(flatten(innings.overs).deliveries)")
    ).selectExpr(
        "file_name",
        "bigint(size(flatten(map_values(info.players)))) AS roster_entries",
        f"bigint({official_count_sql}) AS official_entries",
        "bigint(size(innings)) AS innings_entries",
        "bigint(size(flatten(innings.overs))) AS over_entries",
        "bigint(size(balls)) AS deliveries",
        "bigint(size(flatten(array_compact(balls.wickets)))) AS wickets",
        "aggregate(balls, 0L, (runs, ball) -> runs + ball.runs.total) AS runs",
        "try_element_at(balls, -1).batter AS last_batter",
    )


def build_reject_rows(documents_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per rejected file (position 0) and per dropped innings (its 1-based position in the file).

    `breaches` lists the schema violations of an invalid `info` or innings, and is otherwise empty.
    """
    explode_sql = "inline(arrays_zip(array_prepend(dropped_innings, 0), breaches)) AS (position, breaches)"
    rejects_df = documents_df.selectExpr(
        "file_name", *passthrough_columns, "reason", explode_sql
    ).where("position > 0 OR reason IS NOT NULL")
    return rejects_df.selectExpr(
        "file_name",
        *passthrough_columns,
        "position AS innings_position",
        f"if(position = 0, reason, '{INVALID_INNINGS}') AS reason",
        "breaches",
    )


def summarise_load(documents_df: DataFrame) -> DataFrame:
    """Return one row counting total, accepted and rejected files, and innings kept and dropped in accepted files."""
    return documents_df.selectExpr(
        "count(*) AS total_files",
        "count_if(reason IS NULL) AS successful",
        "count(reason) AS rejected",
        "coalesce(sum(size(innings)) FILTER (WHERE reason IS NULL), 0) AS innings_kept",
        "coalesce(sum(size(dropped_innings)) FILTER (WHERE reason IS NULL), 0) AS innings_dropped",
    )


def find_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return duplicate loadable files with their `original`, the first file by name with the same match.

    Documents are compared by a hash of their parsed content, so formatting, key order and ignored fields have no effect.
    """
    fingerprint_sql = "sha2(to_json(struct(info, innings)), 256) AS fingerprint"
    fingerprints_df = checkpoint_reliably(
        loadable(documents_df).selectExpr("file_name", fingerprint_sql)
    )
    with_original_df = with_group_totals(
        fingerprints_df, ["fingerprint"], original=F.min("file_name")
    )
    return with_original_df.where("file_name <> original").select(
        "file_name", "original"
    )
