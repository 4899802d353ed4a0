"""Summaries of warehouse contents, read back from the tables to verify a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from scorebook.operators.groups import aggregate, sums
from scorebook.tables import CORE_TABLES, MATCH_SOURCES, REJECTS
from scorebook.warehouse.access import CoreTables
from scorebook.warehouse.warehouse import Warehouse


def table_sizes(tables: CoreTables) -> DataFrame:
    """Return the name, columns and row count of each of the five core tables."""
    summaries = []
    for table in CORE_TABLES:
        df = tables.read(table)
        column_names = ",".join(df.columns)
        summaries.append(
            df.selectExpr(
                f"'{table.name}' AS table_name",
                f"'{column_names}' AS column_names",
                "count(*) AS row_count",
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def summarize_loaded_matches(warehouse: Warehouse) -> DataFrame:
    """Return each loaded match with its source file, load ID and totals of roster rows, deliveries, runs and wickets."""
    sources = warehouse.read_with_load_id(MATCH_SOURCES).select(
        "match_id", "file_name", "file_id", "load_id"
    )
    roster_players = warehouse.match_players.join(warehouse.players, "player_id")
    roster_counts = aggregate(roster_players, ["match_id"], roster_rows=count("*"))
    delivery_totals = aggregate(
        warehouse.deliveries,
        ["match_id"],
        deliveries=count("*"),
        runs=F.sum("runs_total"),
        wickets=count("wicket_type"),
    )
    return (
        sources.join(warehouse.matches, "match_id")
        .join(roster_counts, "match_id", "left")
        .join(delivery_totals, "match_id", "left")
        .fillna(0, ["roster_rows", "deliveries", "runs", "wickets"])
    )


def summarize_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each processed file name with its rejected version count and the totals of its loaded version, if any."""
    rejects = warehouse.read(REJECTS).where("innings_position = 0")
    reject_counts = aggregate(rejects, ["file_name"], rejected_versions=count("*"))
    loaded = summarize_loaded_matches(warehouse).select(
        "file_name", "load_id", "roster_rows", "deliveries", "runs"
    )
    outcomes = loaded.join(reject_counts, "file_name", "full")
    return outcomes.fillna(
        0, ["roster_rows", "deliveries", "runs", "rejected_versions"]
    )


def season_totals(tables: CoreTables, baseline: CoreTables) -> DataFrame:
    """Count matches, new matches since `baseline`, deliveries, runs and roster rows per season and gender."""
    roster_players = tables.match_players.join(tables.players, "player_id", "left_semi")
    roster_counts = aggregate(roster_players, ["match_id"], roster_rows=count("*"))
    delivery_totals = aggregate(
        tables.deliveries, ["match_id"], deliveries=count("*"), runs=F.sum("runs_total")
    )
    matches = tables.matches.join(
        baseline.matches.selectExpr("match_id", "true AS is_old"), "match_id", "left"
    )
    return aggregate(
        matches.join(roster_counts, "match_id", "left").join(
            delivery_totals, "match_id", "left"
        ),
        ["season", "gender"],
        match_count=count("*"),
        new_matches=count_if(isnull("is_old")),
        **sums("deliveries", "runs", "roster_rows"),
    ).fillna(0)
