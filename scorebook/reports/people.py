"""Reports on the appearances of players and officials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, desc

from scorebook.functions.cricket import explode_teams, won_by
from scorebook.functions.dates import match_day
from scorebook.operators.groups import (
    aggregate,
    first_per_group,
    skew_aware_join,
    top_n_per_group,
)


def rostered_names(match_players: DataFrame, players: DataFrame) -> DataFrame:
    """Join roster rows to the names of known players. This is the only mapping from deliveries to player ids."""
    return skew_aware_join(match_players, players, ["player_id"]).select(
        "match_id", "team", "player_id", "player_name"
    )


def appearances(
    match_players: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the match count, wins, and first and last match dates per player and team."""
    roster_entries = (
        match_players.where("team IS NOT NULL")
        .select("match_id", "player_id", "team")
        .distinct()
    )
    player_team_stats = aggregate(
        roster_entries.join(matches.withColumn("day", match_day()), "match_id"),
        ["player_id", "team"],
        match_count=count("*"),
        wins=count_if(won_by("team")),
        first_date=F.min("day").cast("string"),
        last_date=F.max("day").cast("string"),
    )
    return player_team_stats.join(players, "player_id", "left").select(
        "player_id",
        "team",
        "player_name",
        "match_count",
        "wins",
        "first_date",
        "last_date",
    )


def award_leaders(matches: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the players with the most player-of-the-match awards per season and gender. Ties share a rank."""
    awards = matches.selectExpr(
        "season", "gender", "array_distinct(array_compact(player_of_match)) AS names"
    )
    award_counts = aggregate(
        awards.selectExpr(
            "season", "gender", "size(names) > 1 AS is_shared", "explode(names) AS name"
        ),
        ["season", "gender", "name"],
        awards=count("*"),
        shared_awards=count_if("is_shared"),
    )
    return top_n_per_group(
        award_counts, ["season", "gender"], [desc("awards")], top_n, keep_ties=True
    )


def official_workloads(officials: DataFrame, matches: DataFrame) -> DataFrame:
    """Return match and season counts per official and role, with the team they officiated most often."""
    keys = ["official_name", "role"]
    assignments = (
        officials.select("match_id", *keys)
        .dropna()
        .distinct()
        .join(matches, "match_id")
    )
    workloads = aggregate(
        assignments, keys, match_count=count("*"), season_count=count_distinct("season")
    )
    team_counts = aggregate(
        assignments.select(*keys, explode_teams()),
        [*keys, "team"],
        top_team_matches=count("*"),
    )
    top_teams = first_per_group(team_counts, keys, [desc("top_team_matches"), "team"])
    return workloads.join(top_teams.withColumnRenamed("team", "top_team"), keys)
