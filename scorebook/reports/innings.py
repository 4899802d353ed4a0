"""Innings reports: totals, over-by-over progression, partnerships and chases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from scorebook.functions.cricket import (
    INNINGS_KEY,
    WICKETS_PER_INNINGS,
    is_dismissal,
    is_legal_delivery,
    scheduled_balls,
)
from scorebook.functions.rates import per_over
from scorebook.operators.groups import aggregate, sums
from scorebook.operators.ordered import (
    Ordering,
    collapse_consecutive_rows,
    delivery_ordering,
    with_running_totals,
)
from scorebook.warehouse.scratch import checkpoint_reliably

RECENT_OVERS = 5
OVER_BLOCK_BITS = 16


def score_aggregates() -> dict[str, Column]:
    """Return the `runs`, `wickets` and `legal_balls` aggregate expressions for a group of deliveries."""
    return {
        "runs": F.sum("runs_total"),
        "wickets": count_if(is_dismissal()),
        "legal_balls": count_if(is_legal_delivery()),
    }


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Compute the totals of every innings, taking the team from its first delivery."""
    # Aggregating a string forces a sort-based aggregation, so defer that to the much smaller second step.
    by_team = aggregate(
        deliveries,
        [*INNINGS_KEY, "team"],
        first_id=F.min("innings_id"),
        extras=F.sum("runs_extras"),
        is_super_over=expr("bool_or(super_over IS TRUE)"),
        **score_aggregates(),
    )
    return aggregate(
        by_team,
        INNINGS_KEY,
        team=min_by("team", "first_id"),
        **sums("runs", "extras", "wickets", "legal_balls"),
        run_rate=per_over("sum(runs)", "sum(legal_balls)"),
        is_super_over=bool_or("is_super_over"),
    )


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Compute runs and wickets per over, with running totals and rolling runs for the last five over numbers."""
    overs = aggregate(deliveries, [*INNINGS_KEY, "over"], **score_aggregates())
    # Replicate each block's last overs into the next block, so that the rolling window stays within one partition.
    source_block = f"shiftright(bigint(`over`), {OVER_BLOCK_BITS})"
    overlap_block = f"shiftright(`over` + {RECENT_OVERS - 1}L, {OVER_BLOCK_BITS})"
    overs_by_block = overs.selectExpr(
        "*", f"explode(sequence({source_block}, {overlap_block})) AS block"
    ).withColumn("is_own", expr(f"block = {source_block}"))
    totals = with_running_totals(
        overs_by_block,
        Ordering(INNINGS_KEY, ("over",), "block"),
        total_runs=expr("if(is_own, runs, 0)"),
        total_wickets=expr("if(is_own, wickets, 0)"),
    )
    block_window = Window.partitionBy(*INNINGS_KEY, "block").orderBy(
        expr("bigint(`over`)")
    )
    rolling_window = block_window.rangeBetween(1 - RECENT_OVERS, 0)
    return (
        totals.withColumn("runs_last_5", F.sum("runs").over(rolling_window))
        .where("is_own")
        .select(
            *INNINGS_KEY,
            "over",
            "runs",
            "wickets",
            "total_runs",
            "total_wickets",
            "runs_last_5",
        )
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Return every batting partnership with the score at its end. A pair that resumes later starts a new one."""
    balls = deliveries.select(
        *INNINGS_KEY,
        "innings_id",
        least("batter", "non_striker").alias("batter_a"),
        greatest("batter", "non_striker").alias("batter_b"),
        col("runs_total").alias("runs"),
        is_legal_delivery().cast("int").alias("legal_balls"),
        struct("innings_id", "wicket_type").alias("last_ball"),
    )
    ordering = delivery_ordering(*INNINGS_KEY)
    partnership_totals = collapse_consecutive_rows(
        balls,
        ordering,
        ["batter_a", "batter_b"],
        {"runs": F.sum, "legal_balls": F.sum, "last_ball": F.max},
    )
    numbered = with_running_totals(
        checkpoint_reliably(partnership_totals),
        ordering,
        partnership_number=lit(1),
        score_at_end=col("runs"),
    )
    return numbered.selectExpr(
        *INNINGS_KEY,
        "int(partnership_number) AS partnership_number",
        "batter_a",
        "batter_b",
        "runs",
        "legal_balls",
        "score_at_end",
        "last_ball.wicket_type AS ended_by",
    )


def with_running_score(score_increments: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the match columns and running totals of runs `scored`, balls `bowled` and wickets `lost` after each row.

    Each row is a ball or an over from one innings per match, with its match_id, last innings_id and `score_aggregates`.
    """
    measures = {
        "scored": col("runs"),
        "bowled": col("legal_balls"),
        "lost": col("wickets"),
    }
    return with_running_totals(
        score_increments, delivery_ordering("match_id"), matches, **measures
    )


def chase_states(
    score_increments: DataFrame, deliveries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Apply `with_running_score` to second-innings rows and add `runs_needed`, `balls_left` and `wickets_left`."""
    targets = aggregate(
        deliveries.where("innings_number = 1"),
        ["match_id"],
        target=F.sum("runs_total") + 1,
    )
    limited_overs_matches = matches.where("overs IS NOT NULL").withColumn(
        "scheduled_balls", scheduled_balls()
    )
    return with_running_score(
        score_increments, limited_overs_matches.join(targets, "match_id")
    ).selectExpr(
        "*",
        "target - scored AS runs_needed",
        "scheduled_balls - bowled AS balls_left",
        f"{WICKETS_PER_INNINGS} - lost AS wickets_left",
    )


def chase_progress(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the state of every limited-overs chase after each ball, excluding matches with an `outcome_method`."""
    balls = deliveries.where("innings_number = 2").select(
        "match_id",
        "innings_id",
        col("runs_total").alias("runs"),
        is_legal_delivery().alias("legal_balls"),
        is_dismissal().alias("wickets"),
    )
    required_rate = when(
        expr("runs_needed > 0 AND balls_left > 0"),
        per_over("runs_needed", "balls_left"),
    )
    return chase_states(
        balls, deliveries, matches.where("outcome_method IS NULL")
    ).select(
        "innings_id",
        "match_id",
        "runs_needed",
        "balls_left",
        "wickets_left",
        required_rate.alias("required_rate"),
    )
