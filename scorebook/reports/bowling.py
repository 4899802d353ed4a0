"""Bowling and fielding reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from scorebook.functions.cricket import (
    INNINGS_KEY,
    in_regular_play,
    is_bowler_wicket,
    is_legal_delivery,
    runs_conceded,
)
from scorebook.functions.rates import per_over
from scorebook.operators.groups import aggregate, skew_aware_join, sums
from scorebook.operators.ordered import delivery_ordering, with_running_totals

HAT_TRICK_WICKETS = 3


def _bowling_aggregates() -> dict[str, Column]:
    return {
        "legal_balls": count_if(is_legal_delivery()),
        "runs_conceded": F.sum(runs_conceded()),
        "wickets": count_if(is_bowler_wicket()),
    }


def scorecards(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute bowling figures for every innings. A maiden is a complete over in which the bowler concedes no runs."""
    overs = aggregate(
        deliveries, [*INNINGS_KEY, "bowler", "over"], **_bowling_aggregates()
    )
    return aggregate(
        skew_aware_join(overs, matches, ["match_id"]),
        [*INNINGS_KEY, "bowler"],
        **sums("legal_balls", "runs_conceded", "wickets"),
        maidens=expr("count_if(legal_balls >= balls_per_over AND runs_conceded = 0)"),
    ).withColumn("economy", per_over("runs_conceded", "legal_balls"))


def careers(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute career records per match type, excluding super overs. Best figures are most wickets, then fewest runs."""
    stat_columns = ("legal_balls", "runs_conceded", "wickets")
    per_innings = aggregate(
        deliveries.where(in_regular_play()),
        [*INNINGS_KEY, "bowler"],
        **_bowling_aggregates(),
    )
    return aggregate(
        per_innings.join(matches, "match_id"),
        ["match_type", "bowler"],
        **sums(*stat_columns),
        best=expr("max(struct(wickets, -runs_conceded AS saved))"),
    ).select(
        "match_type",
        "bowler",
        *stat_columns,
        try_divide("runs_conceded", "wickets").alias("average"),
        per_over("runs_conceded", "legal_balls").alias("economy"),
        expr("best.wickets AS best_wickets"),
        expr("-best.saved AS best_runs"),
    )


def hat_tricks(deliveries: DataFrame) -> DataFrame:
    """Find streaks of three or more wickets from a bowler's consecutive deliveries in one match."""
    balls = deliveries.where(in_regular_play()).select(
        "match_id", "bowler", "innings_id", is_bowler_wicket().alias("took")
    )
    # Gaps and islands: wickets in the same streak share a running count of wicketless deliveries.
    with_streak_ids = with_running_totals(
        balls, delivery_ordering("match_id", "bowler"), wicketless=~col("took")
    )
    streaks = aggregate(
        with_streak_ids.where("took"),
        ["match_id", "bowler", "wicketless"],
        first_innings_id=F.min("innings_id"),
        last_innings_id=F.max("innings_id"),
        wickets=count("*"),
    )
    return streaks.where(f"wickets >= {HAT_TRICK_WICKETS}").select(
        "first_innings_id", "last_innings_id", "match_id", "bowler", "wickets"
    )


def fielding_credits(deliveries: DataFrame) -> DataFrame:
    """Count each fielder's catches, stumpings and run-outs. A caught-and-bowled is credited to the bowler."""
    fielder_dismissals = deliveries.where(
        "wicket_type IN ('caught', 'caught and bowled', 'stumped', 'run out')"
    ).selectExpr(
        "match_id",
        "wicket_type",
        "explode(if(wicket_type = 'caught and bowled', array(bowler), array_distinct(fielders))) AS fielder",
    )
    per_match = aggregate(
        fielder_dismissals.where("fielder IS NOT NULL"),
        ["fielder", "match_id"],
        catches=expr("count_if(wicket_type IN ('caught', 'caught and bowled'))"),
        stumpings=expr("count_if(wicket_type = 'stumped')"),
        run_outs=expr("count_if(wicket_type = 'run out')"),
        credits=count("*"),
    )
    return aggregate(
        per_match,
        ["fielder"],
        **sums("catches", "stumpings", "run_outs"),
        best_match_credits=F.max("credits"),
    )
