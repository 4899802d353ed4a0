"""Team ratings. Teams are keyed by gender and name, and only matches with a single winner count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    quarter,
    struct,
    year,
)

from scorebook.functions.cricket import has_single_winner, won_by
from scorebook.functions.dates import is_dated, match_day
from scorebook.operators.fixed_point import solve
from scorebook.operators.groups import aggregate, skew_aware_join, sums
from scorebook.warehouse.scratch import checkpoint_reliably, staged

INITIAL_RATING = 1500
# A lead of this many points makes a win ten times as likely as a loss.
RATING_SCALE = 400
# Maximum rating change per quarter.
ELO_K_FACTOR = 64
QUARTERS_PER_CHECKPOINT = 4

OPPOSITION_WEIGHT = 0.5
STRENGTH_TOLERANCE = 0.0005

TEAM_KEY = ["gender", "team"]


def _aggregate_by_opponent(matches: DataFrame, *keys: str) -> DataFrame:
    """Count the matches `played` and `won` by each team against each opponent."""
    team_matches = matches.where(has_single_winner()).selectExpr(
        "*", "stack(2, team_1, team_2, team_2, team_1) AS (team, opponent)"
    )
    return aggregate(
        team_matches,
        [*keys, *TEAM_KEY, "opponent"],
        played=count("*"),
        won=count_if(won_by("team")),
    )


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's Elo rating at the end of every calendar quarter in which it played.

    All matches in a quarter use the ratings from its start, so they are processed in one parallel step.
    """
    dated_matches = matches.where(is_dated()).withColumn(
        "period", year(match_day()) * 4 + quarter(match_day()) - 1
    )
    # Cluster by period so that each iteration can skip the other quarters' data in the staged files.
    by_period = (
        _aggregate_by_opponent(dated_matches, "period")
        .hint("rebalance", "period")
        .sortWithinPartitions("period")
    )
    with staged(by_period, "meetings") as matchups:
        # Safe to collect: years have four digits, so there are fewer than 40,000 quarters.
        periods = sorted(
            row.period for row in matchups.select("period").distinct().collect()
        )
        empty_history = expr(
            "cast(array() AS array<struct<period: int, played: bigint, rating: double>>)"
        )
        ratings = (
            matchups.select(*TEAM_KEY)
            .distinct()
            .withColumn("rating", lit(float(INITIAL_RATING)))
        )
        histories = []
        for start in range(0, max(len(periods), 1), QUARTERS_PER_CHECKPOINT):
            ratings = ratings.withColumn("history", empty_history)
            for period in periods[start : start + QUARTERS_PER_CHECKPOINT]:
                ratings = _update_quarter_ratings(
                    ratings, matchups.where(f"period = {period}")
                )
            ratings = checkpoint_reliably(ratings)
            histories.append(ratings.selectExpr(*TEAM_KEY, "inline(history)"))
    return reduce(DataFrame.union, histories).selectExpr(
        *TEAM_KEY,
        "int(period div 4) AS year",
        "period % 4 + 1 AS quarter",
        "played",
        "rating",
    )


def _update_quarter_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Apply one quarter's Elo update and append an entry to the `history` of each team that played."""
    # Each matchup's window partition has one row per team, so the sum minus a team's rating is its opponent's.
    matchup_window = Window.partitionBy(
        "gender", least("team", "opponent"), greatest("team", "opponent")
    )
    opponent_rating = F.sum("rating").over(matchup_window) - col("rating")
    rated_matchups = ratings.join(matchups, TEAM_KEY, "left").withColumn(
        "deficit", opponent_rating - col("rating")
    )
    rating_changes = aggregate(
        rated_matchups,
        [*TEAM_KEY, "rating", "history"],
        period=F.max("period"),
        played=F.sum("played"),
        move=expr(
            f"{ELO_K_FACTOR} * sum(won - played / (1 + pow(10, deficit / {RATING_SCALE}))) / sum(played)"
        ),
    )
    return rating_changes.selectExpr(
        *TEAM_KEY,
        "rating + coalesce(move, 0) AS rating",
        "if(move IS NULL, history, concat(history, array(struct(period, played, rating + move AS rating)))) AS history",
    )


def compute_team_strengths(matches: DataFrame) -> DataFrame:
    """Compute each team's strength: its win rate plus half its opponents' mean strength, to within 0.05%."""
    matchups = checkpoint_reliably(_aggregate_by_opponent(matches))
    records = aggregate(matchups, TEAM_KEY, **sums("played", "won")).withColumn(
        "node", struct(*TEAM_KEY)
    )
    edges = skew_aware_join(
        matchups,
        records.selectExpr(*TEAM_KEY, "node", "played AS all_played"),
        TEAM_KEY,
    ).selectExpr(
        "struct(gender, opponent AS team) AS source",
        "node AS target",
        f"{OPPOSITION_WEIGHT}D * played / all_played AS weight",
    )
    # Each iteration shrinks the largest change by a factor of OPPOSITION_WEIGHT, which bounds the remaining error.
    error_bound = F.max("change") * (OPPOSITION_WEIGHT / (1 - OPPOSITION_WEIGHT))
    average_strength = 0.5 / (1 - OPPOSITION_WEIGHT)
    nodes = records.selectExpr("node", "won / played AS base")
    nodes = nodes.withColumn(
        "start", col("base") + OPPOSITION_WEIGHT * average_strength
    )
    solution = solve(nodes, edges, error_bound <= STRENGTH_TOLERANCE * F.min("value"))
    return records.join(solution, "node").selectExpr(
        *TEAM_KEY, "played", "won", "value AS strength"
    )
