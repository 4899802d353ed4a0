"""In-play predictions from the current state of a limited-overs match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import has_regular_result, scheduled_balls
from scorebook.models.training import (
    TRAINING_CUTOFF,
    predict_amount,
    predict_chance,
    split_by_date,
)
from scorebook.operators.groups import aggregate
from scorebook.reports.innings import chase_states, innings_totals, score_aggregates


def _safe_log_sql(expr: str) -> str:
    """Return a SQL log transform that stays finite for zeros and for negative counts in dirty data."""
    return f"log1p(greatest({expr}, 0))"


_PRESSURE = f"({_safe_log_sql('runs_needed')} - {_safe_log_sql('balls_left')})"
_SHARE_BOWLED = "least(bowled / greatest(scheduled_balls, 1), 1)"

CHASE_STATE = (
    "runs_needed",
    "balls_left",
    "wickets_left",
    "scheduled_balls",
    "scored",
    "bowled",
)
CHASE_FEATURES = (
    _PRESSURE,
    f"{_PRESSURE} * {_safe_log_sql('balls_left')}",
    _safe_log_sql("runs_needed"),
    _safe_log_sql("wickets_left"),
    f"{_safe_log_sql('wickets_left')} * {_safe_log_sql('balls_left')}",
    _safe_log_sql("scheduled_balls"),
    f"({_safe_log_sql('scored')} - {_safe_log_sql('bowled')}) * {_SHARE_BOWLED}",
    "runs_needed <= 0",
)

PROJECTION_FEATURES = (
    "halfway_runs",
    "recent_runs",
    "balls_left",
    _safe_log_sql("balls_left"),
    "wickets_lost",
    "wickets_lost * balls_left / 100",
)


def predict_chase_win_probability(
    deliveries: DataFrame, matches: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the chasing team's win probability at the end of each over, for matches from `cutoff` on.

    Uses logistic regression on the runs, balls and wickets remaining. Overs are ordered by their
    last delivery, so later deliveries never leak into a match state.
    """
    second_innings = deliveries.where("innings_number = 2")
    decided_matches = (
        split_by_date(matches, cutoff)
        .where(has_regular_result())
        .where("outcome_winner IN (team_1, team_2)")
    )
    chasing_teams = innings_totals(second_innings).select("match_id", "team")
    overs = aggregate(
        second_innings,
        ["match_id", "over"],
        innings_id=F.max("innings_id"),
        **score_aggregates(),
    )
    examples = chase_states(
        overs, deliveries, decided_matches.join(chasing_teams, "match_id")
    ).selectExpr(
        "match_id",
        "`over`",
        "outcome_winner = team AS chaser_won",
        "is_training",
        *CHASE_STATE,
    )
    return predict_chance(examples, "chaser_won", CHASE_FEATURES).selectExpr(
        "match_id", "`over`", "chaser_won", "prediction AS win_probability"
    )


def predict_first_innings_total(
    deliveries: DataFrame, matches: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the final first-innings total at the halfway point, for matches from `cutoff` on.

    The baseline doubles the halfway score, and a linear regression predicts the residual.
    """
    limited_overs_matches = (
        split_by_date(matches, cutoff)
        .where(has_regular_result())
        .where("overs IS NOT NULL")
    )
    overs = aggregate(
        deliveries.where("innings_number = 1"),
        ["match_id", "over"],
        **score_aggregates(),
    )
    is_first_half = "2L * `over` < overs"
    examples = aggregate(
        overs.join(
            limited_overs_matches.withColumn("scheduled_balls", scheduled_balls()),
            "match_id",
        ),
        ["match_id", "is_training"],
        passed_halfway=F.expr(f"bool_or(NOT {is_first_half})"),
        final_runs=F.sum("runs"),
        halfway_runs=F.expr(f"sum(if({is_first_half}, runs, 0))"),
        recent_runs=F.expr(
            f"sum(if({is_first_half} AND 4L * `over` >= overs, runs, 0))"
        ),
        wickets_lost=F.expr(f"sum(if({is_first_half}, wickets, 0))"),
        balls_left=F.expr(
            f"double(max(scheduled_balls) - sum(if({is_first_half}, legal_balls, 0)))"
        ),
    ).where("passed_halfway")
    return predict_amount(
        examples, "final_runs - 2 * halfway_runs", PROJECTION_FEATURES
    ).selectExpr(
        "match_id",
        "halfway_runs",
        "final_runs",
        "greatest(2 * halfway_runs + prediction, halfway_runs) AS projected_runs",
    )
