"""Batting reports. Deliveries store names, not ids, so players sharing a name are merged unless stated otherwise.

Reports over all matches pre-aggregate deliveries per match, so that only the aggregates are joined
to `matches`. Reports on a single period filter the deliveries before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    try_divide,
)

from scorebook.functions.cricket import (
    INNINGS_KEY,
    in_regular_play,
    is_boundary,
    is_bowler_wicket,
    is_dismissal,
    is_ball_faced,
)
from scorebook.functions.dates import (
    REPORT_END,
    REPORT_START,
    is_dated,
    match_year,
    played_between,
)
from scorebook.functions.rates import per_hundred, rounded_per_hundred
from scorebook.operators.groups import (
    aggregate,
    first_per_group,
    skew_aware_join,
    sums,
    top_n_per_group,
)
from scorebook.operators.ordered import Ordering, delivery_ordering, with_running_totals
from scorebook.reports.people import rostered_names
from scorebook.warehouse.scratch import checkpoint_reliably

MILESTONES = (50, 100)


def batting_aggregates() -> dict[str, Column]:
    """Return the `balls_faced` and `runs_scored` aggregate expressions for a group of deliveries."""
    return {
        "balls_faced": count_if(is_ball_faced()),
        "runs_scored": F.sum("runs_batter"),
    }


def aggregate_batting_by(
    deliveries: DataFrame, matches: DataFrame, *keys: Column | str
) -> DataFrame:
    """Compute `batting_aggregates` grouped by `keys`, each of which is `batter` or a column of `matches`."""
    per_match = aggregate(deliveries, ["match_id", "batter"], **batting_aggregates())
    return aggregate(
        per_match.join(matches, "match_id"), keys, **sums("balls_faced", "runs_scored")
    )


def top_strike_rates(
    deliveries: DataFrame,
    matches: DataFrame,
    start: str = REPORT_START,
    end: str = REPORT_END,
    count: int = 10,
) -> DataFrame:
    """Return the batters with the most runs per 100 balls in the period, with no minimum on balls faced."""
    period_deliveries = deliveries.join(
        matches.where(played_between(start, end)), "match_id", "left_semi"
    )
    return (
        aggregate(period_deliveries, ["batter"], **batting_aggregates())
        .withColumn("strike_rate", rounded_per_hundred("runs_scored", "balls_faced"))
        .orderBy(desc_nulls_last("strike_rate"), "batter")
        .limit(count)
    )


def yearly_leaders(
    deliveries: DataFrame, matches: DataFrame, min_balls: int = 60, top_n: int = 10
) -> DataFrame:
    """Return the top strike rates per year, gender and match type among batters who faced at least `min_balls`."""
    keys = ["year", "gender", "match_type"]
    dated_matches = matches.where(is_dated()).withColumn("year", match_year())
    qualified_batters = (
        aggregate_batting_by(
            deliveries.where(in_regular_play()), dated_matches, *keys, "batter"
        )
        .where(col("balls_faced") >= min_balls)
        .withColumn("strike_rate", per_hundred("runs_scored", "balls_faced"))
    )
    leaders = top_n_per_group(
        qualified_batters, keys, [desc("strike_rate"), "batter"], top_n
    )
    return leaders.select(
        *keys, "place", "batter", "balls_faced", "runs_scored", "strike_rate"
    )


def strike_rates_by_player(
    deliveries: DataFrame, match_players: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute strike rates per player id, using only names that resolve to exactly one player on the batting team."""
    appearance_key = ["match_id", "team", "batter"]
    resolved_players = aggregate(
        rostered_names(match_players, players).withColumnRenamed(
            "player_name", "batter"
        ),
        appearance_key,
        player_id=F.min("player_id"),
        last_player_id=F.max("player_id"),
    ).where("player_id = last_player_id")
    return aggregate(
        aggregate(deliveries, appearance_key, **batting_aggregates()).join(
            resolved_players, appearance_key
        ),
        ["player_id", col("batter").alias("player_name")],
        match_count=count_distinct("match_id"),
        **sums("balls_faced", "runs_scored"),
    ).withColumn("strike_rate", per_hundred("runs_scored", "balls_faced"))


def scorecards(deliveries: DataFrame) -> DataFrame:
    """Build the batting scorecard of every innings: batting order, runs, balls, boundaries and dismissal type."""
    stat_columns = ("runs", "balls_faced", "fours", "sixes")
    pair_stats = aggregate(
        deliveries,
        [*INNINGS_KEY, "batter", "non_striker", "player_out", "wicket_type"],
        first_id=F.min("innings_id"),
        last_id=F.max("innings_id"),
        runs=F.sum("runs_batter"),
        balls_faced=count_if(is_ball_faced()),
        fours=count_if(is_boundary(4)),
        sixes=count_if(is_boundary(6)),
    )
    player_roles = pair_stats.selectExpr(
        "*",
        "stack(3, 'batter', batter, 'non_striker', non_striker, 'out', player_out) AS (role, name)",
    ).where("name IS NOT NULL")
    batter_stats = aggregate(
        player_roles,
        [*INNINGS_KEY, "name"],
        entrance=expr(
            "min(struct(first_id AS innings_id, role)) FILTER (WHERE role <> 'out')"
        ),
        **{
            column: expr(f"sum(if(role = 'batter', {column}, 0))")
            for column in stat_columns
        },
        how_out=expr(
            "max_by(wicket_type, last_id) FILTER (WHERE role = 'out' AND wicket_type IS NOT NULL)"
        ),
    ).where("entrance IS NOT NULL")
    by_first_appearance = Ordering(
        INNINGS_KEY, ("innings_id", "role"), delivery_ordering().block
    )
    batter_stats = checkpoint_reliably(
        batter_stats.select("*", "entrance.*").drop("entrance")
    )
    return with_running_totals(
        batter_stats, by_first_appearance, batting_order=lit(1)
    ).selectExpr(
        *INNINGS_KEY,
        "name",
        "int(batting_order) AS batting_order",
        *stat_columns,
        "coalesce(how_out, 'not out') AS how_out",
    )


def careers(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute career records per match type, excluding super overs. Dismissals as non-striker are included."""
    regular_deliveries = deliveries.where(in_regular_play())
    scores = aggregate(
        regular_deliveries, [*INNINGS_KEY, "batter"], score=F.sum("runs_batter")
    )
    dismissals = regular_deliveries.where(is_dismissal()).selectExpr(
        "match_id", "player_out AS batter", "true AS is_out"
    )
    return (
        aggregate(
            scores.unionByName(dismissals, allowMissingColumns=True).join(
                matches, "match_id"
            ),
            ["match_type", "batter"],
            innings_batted=F.count("score"),
            runs=F.sum("score"),
            best_score=F.max("score"),
            fifties=expr("count_if(score BETWEEN 50 AND 99)"),
            hundreds=expr("count_if(score >= 100)"),
            dismissals=F.count("is_out"),
        )
        .where("innings_batted > 0")
        .withColumn("average", try_divide("runs", "dismissals"))
    )


def matchups(deliveries: DataFrame) -> DataFrame:
    """Return each batter's record against each bowler they have faced, along with their overall strike rate."""
    matchup_stats = aggregate(
        deliveries,
        ["batter", "bowler"],
        match_count=count_distinct("match_id"),
        balls_faced=count_if(is_ball_faced()),
        runs=F.sum("runs_batter"),
        dismissals=count_if(is_bowler_wicket() & expr("player_out = batter")),
    ).withColumn("strike_rate", per_hundred("runs", "balls_faced"))
    overall_rates = aggregate(deliveries, ["batter"], **batting_aggregates()).select(
        "batter", per_hundred("runs_scored", "balls_faced").alias("batter_strike_rate")
    )
    return skew_aware_join(matchup_stats, overall_rates, ["batter"])


def milestones(deliveries: DataFrame) -> DataFrame:
    """Find the delivery on which a batter first reached each fifty and hundred, with the balls faced so far."""
    batter_key = (*INNINGS_KEY, "batter")
    running_scores = with_running_totals(
        deliveries,
        delivery_ordering(*batter_key),
        score=col("runs_batter"),
        balls_faced=is_ball_faced(),
    )
    milestone_crossings = (
        running_scores.where(f"score >= {min(MILESTONES)}")
        .selectExpr("*", f"explode(array{MILESTONES}) AS milestone")
        .where("score >= milestone AND score - runs_batter < milestone")
    )
    # Keep only the first crossing: negative runs can take a score back below a milestone.
    return first_per_group(
        milestone_crossings, [*batter_key, "milestone"], ["innings_id"]
    ).selectExpr(
        *batter_key,
        "milestone",
        "innings_id AS reached_innings_id",
        "score",
        "balls_faced",
    )
