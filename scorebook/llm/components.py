"""Connected components of linked documents, each labelled with its smallest id."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from scorebook.llm.workspace import Stage
from scorebook.operators.groups import aggregate, skew_aware_join, with_group_totals

_HASH_ORDER_INTERVAL = 3


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """Return (node, component) for every id in the (node, other) edge list that is linked to a different id.

    Each iteration contracts the graph by merging nodes into neighbours. Two out of three iterations prefer the
    smallest id, which collapses stars of any size at once. The third uses a reseeded hash, which shortens chains by a
    constant fraction. The edge count never grows, and duplicates are combined map-side, avoiding an extra shuffle.
    """
    edges = stage(links.select("node", "other").where("node <> other"))
    mappings = []
    for iteration in itertools.count():
        if edges.isEmpty():
            break
        preferred = when(
            _node_priority("node", iteration) < _node_priority("other", iteration),
            col("node"),
        ).otherwise(col("other"))
        endpoints = edges.select(
            explode(array("node", "other")).alias("node"), preferred.alias("option")
        )
        mappings.append(
            stage(
                aggregate(
                    endpoints,
                    ["node"],
                    component=min_by("option", _node_priority("option", iteration)),
                )
            )
        )
        for _ in range(2):
            edges = skew_aware_join(edges, mappings[-1], ["node"]).selectExpr(
                "other AS node", "component AS other"
            )
        edges = stage(edges.where("node <> other"))

    if len(mappings) <= 1:
        return mappings[0] if mappings else edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, components.toDF("component", "last"), ["component"], "left"
        )
        components = joined.selectExpr("node", "coalesce(last, component) AS component")
    if iteration < _HASH_ORDER_INTERVAL:
        return stage(components)
    # A hash-ordered iteration can label a component with any member, so relabel with the smallest id.
    with_min_id = with_group_totals(
        stage(components), ["component"], smallest=F.min("node")
    )
    return stage(with_min_id.selectExpr("node", "smallest AS component"))


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return the sort key used to choose merge targets in this iteration. Lower values are preferred."""
    return (
        col(node_col)
        if (iteration + 1) % _HASH_ORDER_INTERVAL
        else xxhash64(node_col, lit(iteration))
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on index pairs within a task, updating `labels` in place to each component's smallest index."""
    while len(left):
        left, right = labels[left], labels[right]
        left, right = (
            np.maximum(left, right)[left != right],
            np.minimum(left, right)[left != right],
        )
        np.minimum.at(labels, left, right)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]
