"""The teammate graph, which links players listed for the same team in the same match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from scorebook.operators.graph import connected_components, shortest_distances
from scorebook.operators.groups import aggregate, with_group_totals


def _lineup_memberships(match_players: DataFrame) -> DataFrame:
    return match_players.selectExpr(
        "player_id AS member",
        "if(team IS NULL, NULL, struct(match_id, team)) AS circle",
    )


def find_teammate_groups(match_players: DataFrame) -> DataFrame:
    """Return each player's connected component, identified by its smallest player id, and its size."""
    components = connected_components(_lineup_memberships(match_players))
    groups = with_group_totals(
        components, ["component"], group_id=F.min("member"), group_size=count("*")
    )
    return groups.selectExpr("member AS player_id", "group_id", "group_size")


def compute_teammate_distances(match_players: DataFrame) -> DataFrame:
    """Return each player's shortest-path distance from the player with the most matches, or null if unreachable."""
    match_counts = aggregate(
        match_players, ["player_id"], caps=count_distinct("match_id")
    )
    most_capped = match_counts.orderBy(desc("caps"), "player_id").first()
    origin_id = lit(most_capped.player_id if most_capped else None).cast("string")
    memberships = _lineup_memberships(match_players)
    players = memberships.select("member").distinct()
    distances = shortest_distances(
        memberships, players.where(col("member") == origin_id)
    )
    return players.join(distances, "member", "left").select(
        col("member").alias("player_id"), origin_id.alias("origin_id"), "distance"
    )
