"""Entry points for ratings. `data_dir` is a warehouse location or a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.ratings import duels, teams
from scorebook.sources.export import open_tables


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly Elo ratings for all teams."""
    return teams.compute_elo_ratings(open_tables(spark, data_dir).matches)


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win records adjusted for opponent strength."""
    return teams.compute_team_strengths(open_tables(spark, data_dir).matches)


def player_duel_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank score in the dismissal graph."""
    return duels.compute_duel_ranks(open_tables(spark, data_dir).deliveries)
