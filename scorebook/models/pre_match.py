"""Predict the match winner from features available before the first ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from scorebook.functions.cricket import explode_teams, has_single_winner, won_by
from scorebook.functions.dates import match_day
from scorebook.models.training import TRAINING_CUTOFF, predict_chance, split_by_date
from scorebook.operators.groups import aggregate, skew_aware_join

# Pseudo-count of matches, split evenly between wins and losses, that shrinks short histories towards average form.
PRIOR_MATCHES = 8


def predict_winner(
    matches: DataFrame, match_players: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that `team_1` wins, for matches from `cutoff` on.

    Uses logistic regression on the toss and on the form of both teams and their selected players,
    computed from earlier days. An unseen team or a missing roster is treated as average.
    """
    decided_matches = (
        split_by_date(matches, cutoff)
        .where(has_single_winner())
        .withColumn("day", match_day())
    )
    team_results = decided_matches.select("*", explode_teams()).select(
        "match_id",
        "gender",
        "team",
        "day",
        won_by("team").alias("won"),
        expr("if(team = team_1, 1, -1) AS sign"),
    )
    team_edges = aggregate(
        _with_form(team_results, "gender", "team"),
        ["match_id"],
        team_edge=expr("sum(sign * form)"),
    )

    player_results = (
        match_players.select("match_id", "team", "player_id")
        .distinct()
        .join(team_results, ["match_id", "team"])
    )
    line_up_edges = aggregate(
        _with_form(player_results, "player_id"),
        ["match_id"],
        line_up_edge=expr(
            "avg(form) FILTER (WHERE sign = 1) - avg(form) FILTER (WHERE sign = -1)"
        ),
    )

    examples = (
        decided_matches.join(team_edges, "match_id")
        .join(line_up_edges, "match_id", "left")
        .selectExpr(
            "match_id",
            "outcome_winner = team_1 AS team_1_won",
            "is_training",
            "team_edge",
            "coalesce(line_up_edge, team_edge) AS line_up_edge",
            "CASE toss_winner WHEN team_1 THEN 1 WHEN team_2 THEN -1 ELSE 0 END AS toss_edge",
        )
    )
    return predict_chance(
        examples, "team_1_won", ["team_edge", "line_up_edge", "toss_edge"]
    ).selectExpr("match_id", "team_1_won", "prediction AS win_probability")


def _with_form(results: DataFrame, *keys: str) -> DataFrame:
    """Add `form`: smoothed wins minus losses per match on earlier days. Each window partition has one row per day."""
    history_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = aggregate(
        results, [*keys, "day"], played=count("*"), balance=expr("sum(if(won, 1, -1))")
    )
    form = F.sum("balance").over(history_window) / (
        F.sum("played").over(history_window) + PRIOR_MATCHES
    )
    return skew_aware_join(
        results,
        daily_totals.select(*keys, "day", zeroifnull(form).alias("form")),
        [*keys, "day"],
    )
