"""Entry points for the graph queries. `data_dir` is a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.documents.flatten import roster_rows
from scorebook.documents.landed import read_loadable_documents
from scorebook.networks import identities, teammates
from scorebook.sources.export import open_tables


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of players connected through shared line-ups."""
    return teammates.find_teammate_groups(open_tables(spark, data_dir).match_players)


def teammate_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degrees of separation from the most capped player."""
    return teammates.compute_teammate_distances(
        open_tables(spark, data_dir).match_players
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored and newly landed player ids and names that are linked by shared names or name changes."""
    rosters = roster_rows(read_loadable_documents(spark, data_dir))
    return identities.cluster_identities(open_tables(spark, data_dir).players, rosters)
