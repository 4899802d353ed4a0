"""Compute the results of rain-shortened matches from the scoring resources each team used.

The expected share of an innings' runs remaining, with a fraction u of its balls left and w wickets
lost, follows the exponential form of Duckworth and Lewis ("A fair method for resetting the target in
interrupted one-day cricket matches", 1998):

    resources(u, w) = F (1 - exp(-decay u / F)) / (1 - exp(-decay)),  F = (1 - w / 10) ^ wicket_power

Its two parameters are fitted for each match type from the first innings of uninterrupted matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, when

from scorebook.functions.cricket import (
    WICKETS_PER_INNINGS,
    decided_by_rain_rule,
    has_regular_result,
    scheduled_balls,
)
from scorebook.operators.groups import aggregate, first_per_group
from scorebook.reports.innings import (
    innings_totals,
    score_aggregates,
    with_running_score,
)

# Both parameters are grid-searched over 0.1, 0.2 and so on, up to this many tenths.
GRID_TENTHS = 30
# The fraction of balls left is rounded to the nearest 1 / BALL_STEPS.
BALL_STEPS = 50
# Fallback parameters for a match type with no uninterrupted matches to fit on.
DEFAULT_CURVE = {"decay": 1.4, "wicket_power": 1.0}


def _resources_remaining_sql(share_left: str, wickets_lost: str) -> str:
    wicket_factor = f"pow(1 - {wickets_lost} / {WICKETS_PER_INNINGS}, wicket_power)"
    remaining = f"{wicket_factor} * (1 - exp(-decay * greatest({share_left}, 0) / {wicket_factor})) / (1 - exp(-decay))"
    return f"if({wickets_lost} < {WICKETS_PER_INNINGS}, {remaining}, 0)"


def _filter_limited_overs(matches: DataFrame) -> DataFrame:
    return matches.withColumn("scheduled_balls", scheduled_balls()).where(
        "scheduled_balls > 0"
    )


def fit_resource_curves(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Fit `decay` and `wicket_power` for each match type by least squares.

    Start-of-over states are pre-aggregated to a few hundred means per match type,
    so the cost of the grid search does not grow with the data.
    """
    first_innings = deliveries.where("innings_number = 1")
    overs = aggregate(
        first_innings,
        ["match_id", "over"],
        innings_id=F.max("innings_id"),
        **score_aggregates(),
    )
    totals = aggregate(first_innings, ["match_id"], final_runs=F.sum("runs_total"))
    uninterrupted_matches = _filter_limited_overs(
        matches.where(has_regular_result())
    ).join(totals, "match_id")
    states = with_running_score(overs, uninterrupted_matches).selectExpr(
        "match_type",
        f"round({BALL_STEPS} * (1 - (bowled - legal_balls) / scheduled_balls)) / {BALL_STEPS} AS share_left",
        "lost - wickets AS wickets_lost",
        "(final_runs - scored + runs) / scheduled_balls AS to_come",
    )
    state_means = aggregate(
        states.where(f"share_left > 0 AND wickets_lost < {WICKETS_PER_INNINGS}"),
        ["match_type", "share_left", "wickets_lost"],
        states=count("*"),
        to_come=avg("to_come"),
    )

    grid = expr(
        f"explode(transform(sequence(1, {GRID_TENTHS}), tenths -> tenths / 10))"
    )
    candidates = state_means.withColumn("decay", grid).withColumn("wicket_power", grid)
    # For an optimally scaled curve, maximising the explained sum of squares minimises the squared error.
    fits = aggregate(
        candidates.withColumn(
            "resources", expr(_resources_remaining_sql("share_left", "wickets_lost"))
        ),
        ["match_type", "decay", "wicket_power"],
        explained=expr(
            "pow(sum(states * resources * to_come), 2) / sum(states * resources * resources)"
        ),
    )
    return first_per_group(
        fits, ["match_type"], [desc("explained"), "decay", "wicket_power"]
    ).drop("explained")


def build_resource_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Build a lookup table of the fitted share of runs remaining, by percent of balls left and wickets lost."""
    return (
        fit_resource_curves(deliveries, matches)
        .selectExpr("*", "explode(sequence(0, 100, 5)) AS percent_left")
        .selectExpr(
            "*", f"explode(sequence(0, {WICKETS_PER_INNINGS - 1})) AS wickets_lost"
        )
        .withColumn(
            "resources",
            expr(_resources_remaining_sql("percent_left / 100", "wickets_lost")),
        )
        .drop(*DEFAULT_CURVE)
    )


def compute_rain_rule_targets(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the par score and winner of each rain-rule match, and compare them with the recorded result.

    The tables do not record when play stopped or the revised over limit, so each innings is assumed
    to have been cut off where it ended. `par_score` is the score the chasing team needed to tie at that
    point: the first-innings total scaled by the ratio of resources used. A match that cannot be decided
    has a null result, with the reason in `undecided_because`.
    """
    rain_matches = matches.where(decided_by_rain_rule()).withColumn(
        "scheduled_balls", scheduled_balls()
    )
    rain_deliveries = deliveries.where("innings_number IN (1, 2)").join(
        rain_matches, "match_id", "left_semi"
    )
    resources_used = 1 - expr(
        _resources_remaining_sql("1 - legal_balls / scheduled_balls", "wickets")
    )
    innings = (
        rain_matches.join(innings_totals(rain_deliveries), "match_id", "left")
        .join(fit_resource_curves(deliveries, matches), "match_type", "left")
        .fillna(DEFAULT_CURVE)
        .withColumn("resources", when(col("scheduled_balls") > 0, resources_used))
    )
    innings_aggs = {
        f"{prefix}_{column}": expr(
            f"max({column}) FILTER (WHERE innings_number = {innings_number})"
        )
        for innings_number, prefix in enumerate(("first", "second"), start=1)
        for column in ("team", "runs", "resources")
    }
    undecided_reason = """CASE WHEN scheduled_balls > 0 IS NOT TRUE THEN 'no_limit_on_overs'
        WHEN first_resources > 0 IS NOT TRUE THEN 'no_first_innings'
        WHEN second_resources IS NULL THEN 'no_second_innings' END"""
    par_score = "if(undecided_because IS NULL, floor(first_runs * (second_resources / first_resources)), NULL)"
    winner = "CASE WHEN second_runs > par_score THEN second_team WHEN second_runs < par_score THEN first_team END"
    return (
        aggregate(
            innings,
            ["match_id", "match_type", "outcome_winner", "scheduled_balls"],
            **innings_aggs,
        )
        .withColumn("undecided_because", expr(undecided_reason))
        .withColumn("par_score", expr(par_score))
        .selectExpr(
            "match_id",
            "match_type",
            *innings_aggs,
            "par_score",
            "second_runs - par_score AS runs_above_par",
            f"{winner} AS model_winner",
            "outcome_winner AS recorded_winner",
            f"if(undecided_because IS NULL, {winner} <=> outcome_winner, NULL) AS agrees",
            "undecided_because",
        )
    )
