"""Streaming reports that update incrementally as matches and deliveries are loaded.

They use no watermarks, because a match loaded years after it was played must still be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, struct
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.cricket import INNINGS_KEY, is_dismissal, is_legal_delivery
from scorebook.functions.dates import match_year
from scorebook.functions.rates import rounded_per_hundred
from scorebook.operators.groups import aggregate
from scorebook.reports.batting import batting_aggregates
from scorebook.reports.teams import yearly_records
from scorebook.streaming.sink import LiveTable
from scorebook.tables import Table

RECENT_BALLS = 12

WIN_RECORDS = Table(
    "win_records",
    {
        "year": "int",
        "gender": "string",
        "team": "string",
        "total_matches": "bigint",
        "total_wins": "bigint",
        "win_percentage": "double",
    },
    key=("year", "gender", "team"),
)

STRIKE_RATES = Table(
    "strike_rates",
    {
        "year": "int",
        "batter": "string",
        "balls_faced": "bigint",
        "runs_scored": "bigint",
        "strike_rate": "double",
    },
    key=("year", "batter"),
)

LIVE_SCORES = Table(
    "live_scores",
    {
        "match_id": "string",
        "innings_number": "int",
        "runs": "bigint",
        "wickets": "bigint",
        "legal_balls": "bigint",
        "last_balls": "array<struct<innings_id: bigint, team: string, `over`: int, ball: int,"
        " batter: string, bowler: string, runs_total: int>>",
    },
    key=INNINGS_KEY,
)


def start_win_records_stream(
    matches: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates matches into team win records at `location`."""
    return LiveTable(matches.sparkSession, location, WIN_RECORDS).follow(
        yearly_records(matches), every
    )


def read_win_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest win records written by `start_win_records_stream`."""
    return LiveTable(spark, location, WIN_RECORDS).read()


def start_strike_rates_stream(
    deliveries: DataFrame, matches: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates deliveries into each batter's yearly strike rate.

    `matches` is the static side of a stream-static join, so deliveries whose match is missing from it are
    dropped. If new matches keep arriving, rerun the job after each load instead of setting a trigger interval.
    """
    deliveries_with_year = deliveries.join(
        matches.select("match_id", match_year().alias("year")), "match_id"
    )
    totals = aggregate(deliveries_with_year, STRIKE_RATES.key, **batting_aggregates())
    rates = totals.withColumn(
        "strike_rate", rounded_per_hundred("runs_scored", "balls_faced")
    )
    return LiveTable(deliveries.sparkSession, location, STRIKE_RATES).follow(
        rates, every
    )


def read_strike_rates(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest strike rates written by `start_strike_rates_stream`."""
    return LiveTable(spark, location, STRIKE_RATES).read()


def start_live_scores_stream(
    deliveries: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the score of each innings from deliveries that may arrive out of order.

    This is a single streaming aggregation that runs in the JVM. State per innings is bounded to its totals
    and latest twelve balls, and partial aggregation reduces deliveries to that size before the shuffle.
    """
    ball = struct(
        "innings_id", "team", "over", "ball", "batter", "bowler", "runs_total"
    )
    scores = aggregate(
        deliveries,
        INNINGS_KEY,
        runs=F.sum("runs_total"),
        wickets=count_if(is_dismissal()),
        legal_balls=count_if(is_legal_delivery()),
        # Spark's top-k aggregate, backed by a bounded heap. It is not yet exposed in `functions`.
        last_balls=InternalFunction.collect_top_k(ball, RECENT_BALLS, False),
    )
    return LiveTable(deliveries.sparkSession, location, LIVE_SCORES).follow(
        scores, every
    )


def read_live_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the output of `start_live_scores_stream`: totals, the latest ball and runs off the last twelve balls."""
    scores = LiveTable(spark, location, LIVE_SCORES).read()
    return scores.selectExpr(
        *INNINGS_KEY,
        "last_balls[0].team AS team",
        "runs",
        "wickets",
        "legal_balls",
        *(
            f"last_balls[0].`{field}` AS last_{field}"
            for field in ("over", "ball", "batter", "bowler")
        ),
        "aggregate(last_balls, 0L, (total, bowled) -> total + bowled.runs_total) AS recent_runs",
    )
