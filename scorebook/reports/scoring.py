"""Reports on runs scored and conceded, by venue, team and phase.

Deliveries are always pre-aggregated per match, so only the aggregates are joined to `matches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, median

from scorebook.functions.cricket import (
    EXTRA_KINDS,
    extras_of,
    in_regular_play,
    phase,
    has_regular_result,
    won_by,
)
from scorebook.functions.dates import match_year
from scorebook.functions.rates import per_hundred, per_over
from scorebook.operators.groups import aggregate, sums, with_group_totals
from scorebook.reports.innings import innings_totals, score_aggregates
from scorebook.warehouse.scratch import checkpoint_reliably


def venue_scoring(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return first-innings score statistics and the number of wins batting first for each venue."""
    first_innings = innings_totals(deliveries.where("innings_number = 1"))
    return aggregate(
        matches.where(has_regular_result() & col("venue").isNotNull()).join(
            first_innings, "match_id"
        ),
        ["venue", "gender", "match_type"],
        match_count=count("*"),
        mean_total=avg("runs"),
        # Spark's median buffers one count per distinct total rather than every value.
        median_total=median("runs"),
        highest_total=F.max("runs"),
        bat_first_wins=count_if(won_by("team")),
    )


def scoring_by_phase(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each team's run rate in the opening, middle and closing overs, with the all-team `par_rate`."""
    over_totals = aggregate(
        deliveries.where(in_regular_play()),
        ["match_id", "team", "over"],
        **score_aggregates(),
    )
    phase_totals = aggregate(
        over_totals.join(matches.where("overs IS NOT NULL"), "match_id"),
        ["gender", "match_type", "team", phase().alias("phase")],
        **sums("runs", "legal_balls", "wickets"),
    ).withColumn("run_rate", per_over("runs", "legal_balls"))
    par_rate = per_over("sum(runs)", "sum(legal_balls)")
    return with_group_totals(
        checkpoint_reliably(phase_totals),
        ["gender", "match_type", "phase"],
        par_rate=par_rate,
    )


def extras_conceded(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the extras each team conceded per year, by kind and as a total per 100 deliveries."""
    match_extras = aggregate(
        deliveries,
        ["match_id", "team"],
        deliveries=count("*"),
        **{kind: F.sum(extras_of(kind)) for kind in EXTRA_KINDS},
    )
    fielding_extras = (
        match_extras.join(matches, "match_id")
        .withColumn(
            "fielding_team",
            expr("CASE team WHEN team_1 THEN team_2 WHEN team_2 THEN team_1 END"),
        )
        .where("fielding_team IS NOT NULL")
    )
    yearly_extras = aggregate(
        fielding_extras,
        [match_year().alias("year"), "gender", "fielding_team"],
        **sums("deliveries", *EXTRA_KINDS),
    )
    return yearly_extras.withColumn(
        "extras_per_100", per_hundred(f"({' + '.join(EXTRA_KINDS)})", "deliveries")
    )
