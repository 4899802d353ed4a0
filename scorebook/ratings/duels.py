"""PageRank over dismissals: the wicket of a highly ranked player is worth more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from scorebook.functions.cricket import is_bowler_wicket
from scorebook.operators.fixed_point import solve
from scorebook.operators.groups import aggregate, with_group_totals
from scorebook.warehouse.scratch import checkpoint_reliably

DAMPING = 0.85
# Maximum relative error of each final score.
SCORE_TOLERANCE = 0.004


def compute_duel_ranks(deliveries: DataFrame) -> DataFrame:
    """Compute each player's wickets and PageRank score. Each dismissal is an edge from batter to bowler.

    Dangling nodes (players who were never out) distribute their score uniformly. That scales all
    scores by the same factor, so it is enough to normalize them to a sum of 1 at the end.
    """
    wickets = deliveries.where(is_bowler_wicket()).where("player_out IS NOT NULL")
    dismissal_pairs = wickets.selectExpr("player_out AS source", "bowler AS target")
    pair_counts = checkpoint_reliably(
        aggregate(dismissal_pairs, ["source", "target"], wickets=count("*"))
    )
    players = aggregate(
        pair_counts.selectExpr(
            "stack(2, source, 0L, target, wickets) AS (node, wickets)"
        ),
        ["node"],
        wickets=F.sum("wickets"),
    )
    edges = with_group_totals(pair_counts, ["source"], dismissals=F.sum("wickets"))
    edges = edges.withColumn("weight", DAMPING * col("wickets") / col("dismissals"))
    # With a base of 1, the largest change bounds every value's relative error. Normalization can double it.
    nodes = players.selectExpr("node", "1D AS base", f"{1 / (1 - DAMPING)}D AS start")
    solution = solve(nodes, edges, F.max("change") <= SCORE_TOLERANCE / 2)
    total = solution.agg(F.sum("value")).first()[0] or 1.0
    scores = solution.withColumn("score", col("value") / total)
    return players.join(scores, "node").selectExpr("node AS name", "wickets", "score")
