"""Batting style profiles, based on each batter's shares of dot balls, shots for 1-3 runs, fours and sixes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from scorebook.functions.cricket import is_ball_faced
from scorebook.operators.groups import aggregate
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.warehouse.scratch import checkpoint_reliably

MIN_BALLS = 100
SHARE_CONDITIONS = {
    "dot_share": "runs_batter = 0",
    "running_share": "runs_batter BETWEEN 1 AND 3",
    "four_share": "runs_batter = 4",
    "six_share": "runs_batter = 6",
}


def build_batter_profiles(
    deliveries: DataFrame, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Compute the four scoring shares for every batter who has faced at least `min_balls`."""
    shares = {
        name: expr(f"count_if({condition}) / count(*)")
        for name, condition in SHARE_CONDITIONS.items()
    }
    profiles = aggregate(
        deliveries.where(is_ball_faced()), ["batter"], balls=count("*"), **shares
    )
    return profiles.where(col("balls") >= min_balls).drop("balls")


def find_similar_batters(
    deliveries: DataFrame, k: int = 5, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Find each batter's `k` nearest neighbours by Euclidean distance between profiles. The search is exact."""
    return nearest_neighbours(
        build_batter_profiles(deliveries, min_balls),
        "batter",
        list(SHARE_CONDITIONS),
        k,
    )


def cluster_batting_styles(
    deliveries: DataFrame,
    n_clusters: int = 4,
    min_balls: int = MIN_BALLS,
    seed: int = 0,
) -> DataFrame:
    """Return each batter's profile and `cluster`, using k-means on the standardised shares."""
    profiles = checkpoint_reliably(build_batter_profiles(deliveries, min_balls))
    stats_exprs = [
        f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in SHARE_CONDITIONS
    ]
    standardised_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            SHARE_CONDITIONS, profiles.selectExpr(*stats_exprs).first()
        )
        if has_variance
    ]
    if not standardised_cols:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*standardised_cols))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
