"""Approximate aggregations using Spark's mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from scorebook.functions.cricket import INNINGS_KEY, in_regular_play
from scorebook.operators.groups import aggregate

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14
PERCENTILES = (50, 75, 90, 99)
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def estimate_distinct_players(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the distinct counts of batters, bowlers and batter-bowler pairs per gender and season.

    The row with a null season is a rollup of all seasons. It merges their sketches instead of
    rescanning the deliveries.
    """
    sketch_columns = {
        "batters": ["batter"],
        "bowlers": ["bowler"],
        "pairings": ["batter", "bowler"],
    }
    matchups = aggregate(
        deliveries, ["match_id", "batter", "bowler"], deliveries=count("*")
    )
    season_sketches = aggregate(
        matchups.join(matches, "match_id"),
        ["gender", "season"],
        deliveries=F.sum("deliveries"),
        **{
            name: hll_sketch_agg(xxhash64(*columns), SKETCH_PRECISION)
            for name, columns in sketch_columns.items()
        },
    )
    return aggregate(
        season_sketches.withColumn("season", expr("explode(array(season, NULL))")),
        ["gender", "season"],
        deliveries=F.sum("deliveries"),
        **{name: hll_sketch_estimate(hll_union_agg(name)) for name in sketch_columns},
    )


def estimate_score_quantiles(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of batters' scores per gender and match type."""
    scores = aggregate(
        deliveries.where(in_regular_play()),
        [*INNINGS_KEY, "batter"],
        score=F.sum("runs_batter"),
    )
    return aggregate(
        scores.join(matches, "match_id"),
        ["gender", "match_type"],
        scores=count("*"),
        cuts=percentile_approx(
            "score", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
        ),
    ).selectExpr(
        "gender",
        "match_type",
        "scores",
        *(f"cuts[{index}] AS p{percent}" for index, percent in enumerate(PERCENTILES)),
    )


def estimate_frequent_batters(
    deliveries: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every batter whose fraction of all deliveries is at least `min_support`, and none below half of it.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count. It is sized to
    keep that under a quarter of `min_support`, and the filter threshold is three quarters of `min_support`.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(16 / min_support)
    return (
        deliveries.selectExpr(
            "count(*) AS total",
            f"approx_top_k(batter, {top_k}, {max_items_tracked}) AS frequent",
        )
        .selectExpr("total", "inline(frequent) AS (batter, estimated_deliveries)")
        .where(col("estimated_deliveries") >= col("total") * (0.75 * min_support))
        .drop("total")
    )
