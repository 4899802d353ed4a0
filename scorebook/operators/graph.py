"""Graph connectivity among members that share a group (`circle`), such as players that share line-ups.

Both operators work directly on (member, circle) rows and never enumerate the member pairs within
a circle. A row with a null circle creates no edge.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.groups import aggregate, with_group_totals
from scorebook.warehouse.folder import escape_glob
from scorebook.warehouse.scratch import (
    checkpoint_reliably,
    new_scratch_path,
    staged,
    temporary_location,
    materialize_to_parquet,
)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return one (member, component) row per member. Members connected through circles share a component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the neighbour with the lowest hash. The
    graph shrinks by a constant factor each time, so even a long path takes only about log n iterations.
    """
    with temporary_location(memberships.sparkSession, "components") as temp_dir:
        paths = (f"{temp_dir}/{index}" for index in itertools.count())
        members = memberships.selectExpr("member", "circle", "md5(member) AS node")
        star_edges = with_group_totals(
            members.where("circle IS NOT NULL"), ["circle"], other=F.min("node")
        )
        edges = materialize_to_parquet(_distinct_edges(star_edges), next(paths))

        label_mappings = []
        while not edges.isEmpty():
            # The hash is both a node's random priority in this iteration and the merged node's ID in the next.
            leader_candidates = edges.selectExpr(
                "explode(array(node, other)) AS node",
                "least(md5(node), md5(other)) AS leader",
            )
            leaders = materialize_to_parquet(
                aggregate(leader_candidates, ["node"], leader=F.min("leader")),
                next(paths),
            )
            label_mappings.append(leaders)
            partly_relabelled = edges.join(leaders, "node").selectExpr(
                "other AS node", "leader AS other"
            )
            relabelled = partly_relabelled.join(leaders, "node").selectExpr(
                "leader AS node", "other"
            )
            edges = materialize_to_parquet(_distinct_edges(relabelled), next(paths))

        # Compose the mappings in reverse so that each join is no larger than the graph at that iteration.
        components = None
        for mapping in reversed(
            [
                members.selectExpr("member AS node", "node AS leader").distinct(),
                *label_mappings,
            ]
        ):
            if components is not None:
                mapping = mapping.join(
                    components.toDF("leader", "last_leader"), "leader", "left"
                )
                mapping = mapping.selectExpr(
                    "node", "coalesce(last_leader, leader) AS leader"
                )
            components = mapping
        return checkpoint_reliably(components.toDF("member", "component"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return undirected.where("node <> other").distinct()


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (member, distance) for every member reachable from `sources` through shared circles.

    Runs a breadth-first search with no depth limit. A member's neighbours are at most one level
    closer to a source, so the last two frontiers are enough to exclude visited members. The
    memberships are partitioned once by member and once by circle; after that only frontiers are shuffled.
    """
    spark = memberships.sparkSession
    output_dir = new_scratch_path(spark, "distances")
    frontier = materialize_to_parquet(
        sources.select("member"), f"{output_dir}/distance=0"
    )
    visited = frontier
    with (
        staged(memberships.where("circle IS NOT NULL").distinct(), "links") as edges,
        _cache_partitioned(edges, "member") as by_member,
        _cache_partitioned(edges, "circle") as by_circle,
    ):
        for distance in itertools.count(1):
            if frontier.isEmpty():
                break
            circles = (
                by_member.join(frontier, "member", "left_semi")
                .select("circle")
                .distinct()
            )
            neighbours = (
                by_circle.join(circles, "circle", "left_semi")
                .select("member")
                .distinct()
            )
            next_frontier = materialize_to_parquet(
                neighbours.join(visited, "member", "left_anti"),
                f"{output_dir}/distance={distance}",
            )
            visited, frontier = frontier.union(next_frontier), next_frontier
    return spark.read.schema("member string, distance int").parquet(
        escape_glob(output_dir)
    )


@contextmanager
def _cache_partitioned(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache `rows` partitioned and sorted for joins on `key`. Lost partitions are recomputed from the staged table."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = rows.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
