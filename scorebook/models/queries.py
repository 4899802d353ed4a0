"""Entry points for the models. `data_dir` is a warehouse location or a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.models import (
    anomalies,
    ball_by_ball,
    in_play,
    pre_match,
    rain_rule,
    styles,
)
from scorebook.sources.export import open_tables


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each over of the holdout matches."""
    tables = open_tables(spark, data_dir)
    return in_play.predict_chase_win_probability(tables.deliveries, tables.matches)


def first_innings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first-innings total of each holdout match from the halfway point."""
    tables = open_tables(spark, data_dir)
    return in_play.predict_first_innings_total(tables.deliveries, tables.matches)


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pre-match win probability of `team_1` in each holdout match."""
    tables = open_tables(spark, data_dir)
    return pre_match.predict_winner(tables.matches, tables.match_players)


def expected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's actual and expected runs for the balls faced in the holdout matches."""
    tables = open_tables(spark, data_dir)
    return ball_by_ball.predict_expected_runs(tables.deliveries, tables.matches)


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five batters with the most similar scoring profile to each qualifying batter."""
    return styles.find_similar_batters(open_tables(spark, data_dir).deliveries)


def batting_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster qualifying batters into four scoring styles."""
    return styles.cluster_batting_styles(open_tables(spark, data_dir).deliveries)


def rain_rule_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the results of rain-rule matches using resource curves fitted on uninterrupted innings."""
    tables = open_tables(spark, data_dir)
    return rain_rule.compute_rain_rule_targets(tables.deliveries, tables.matches)


def scoring_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected share of an innings' runs remaining, by match type, balls left and wickets lost."""
    tables = open_tables(spark, data_dir)
    return rain_rule.build_resource_table(tables.deliveries, tables.matches)


def unusual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's anomaly score relative to its match type, with a flag for outliers."""
    tables = open_tables(spark, data_dir)
    return anomalies.detect_anomalous_matches(tables.deliveries, tables.matches)
