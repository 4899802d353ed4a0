"""Expected runs per ball, given the match situation, the batter and the bowler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from scorebook.functions.cricket import is_ball_faced, phase
from scorebook.models.training import TRAINING_CUTOFF, split_by_date
from scorebook.operators.groups import aggregate, sums, with_group_totals
from scorebook.reports.batting import batting_aggregates
from scorebook.warehouse.scratch import checkpoint_reliably

# (grouping keys, prior weight in balls), in fitting order. An effect with that many training balls is shrunk by half.
EFFECTS = (
    (("match_type", "phase"), 10),
    (("batter",), 120),
    (("bowler",), 400),
)


def predict_expected_runs(
    deliveries: DataFrame, matches: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Return each batter's balls faced, actual runs and expected runs from `cutoff` on, training on earlier matches.

    The prediction for a ball is the global mean plus additive effects for the situation, the
    batter and the bowler. Each effect is the shrunken mean residual after the previous effects,
    or 0 for a key unseen in training. Effects are joined as tables, so the model scales to any
    number of players.
    """
    balls_faced = deliveries.where(is_ball_faced()).join(
        split_by_date(matches, cutoff), "match_id"
    )
    matchups = checkpoint_reliably(
        aggregate(
            balls_faced,
            ["is_training", "match_type", phase().alias("phase"), "batter", "bowler"],
            **batting_aggregates(),
        )
    )
    global_mean = (
        matchups.where("is_training")
        .selectExpr("coalesce(sum(runs_scored) / sum(balls_faced), 0)")
        .first()[0]
    )
    matchups = matchups.withColumn("per_ball", lit(global_mean))

    residual_sum = "sum(if(is_training, runs_scored - balls_faced * per_ball, 0))"
    for keys, prior_balls in EFFECTS:
        effect = expr(
            f"{residual_sum} / (sum(if(is_training, balls_faced, 0)) + {prior_balls})"
        )
        adjusted = with_group_totals(matchups, keys, effect=effect).withColumn(
            "per_ball", expr("per_ball + effect")
        )
        matchups = checkpoint_reliably(adjusted.drop("effect"))

    return aggregate(
        matchups.where("NOT is_training"),
        ["batter"],
        **sums("balls_faced", "runs_scored"),
        expected_runs=expr("sum(balls_faced * greatest(per_ball, 0))"),
    )
