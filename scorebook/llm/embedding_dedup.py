"""Find near-duplicate embeddings with an exact cosine similarity join, using dual traversal of cover trees.

Spark builds the top of the hierarchy. Each label's vectors are recursively partitioned around nested centres
until every *cell* fits in a task. Node pairs are expanded at each level and pruned as soon as their bounding
balls are too far apart to match. Each remaining cell pair is compared by dual traversal of its cover trees.
Balls that lie entirely within the distance threshold of each other are linked in bulk, which avoids
pairwise comparisons in large clusters of near-duplicates.

Pruning depends on the data's intrinsic dimension: on high-dimensional uniform noise no exact method
can prune much, and work grows quadratically with a label's size, although task size stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from scorebook.llm.blocks import mix64
from scorebook.llm.components import merge_labels, connected_components
from scorebook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_close_nodes,
    find_close_pairs,
    distance,
)
from scorebook.llm.workspace import (
    Stage,
    materialize_result,
    distribute_package,
    workspace,
)
from scorebook.operators.groups import (
    aggregate,
    skew_aware_join,
    top_n_per_group,
    with_group_totals,
)

# Maximum number of children when Spark splits a node.
FANOUT = 16
# Minimum number of nearby sampled centres that indicates a hub, a dense cluster of near-duplicates.
HUB_CENTRES = 3
# Cells are shuffled in groups sized to about this many full cells. Each task holds two groups.
CELLS_PER_GROUP = 3
# Approximate block size for assigning points to centres, so a large node is spread over many tasks.
POINTS_PER_BLOCK = 4096

_VECTOR_COLUMNS = ["label", "embedding"]
_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"""


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, cell_size: int = 4096
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Rows are linked if they have the same label and dimension and a double-precision cosine similarity
    of at least `min_cosine`. The smallest id in each component is marked as `kept`. Identical vectors are
    deduplicated first, and tasks return counts and spanning forests, so the full edge list is never built.
    `cell_size` limits task size and does not affect the result.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or
    contains a null or non-finite element. Duplicate rows link to each other, and rows with the same id
    share a component. A row with a null id has no component and is kept. Other columns are ignored,
    and empty input returns an empty result.
    """
    df = vectors.select("vec_id", *_VECTOR_COLUMNS)
    with workspace(vectors.sparkSession, "embeddings") as stage:
        points = _deduplicate_points(df, stage)
        hierarchy = _partition_into_cells(
            points, min_cosine, cell_size, stage, in_bulk=True
        )
        schema = "point bigint, n_links bigint, node bigint, other bigint"
        traversal_links = hierarchy.traverse(
            partial(_summarise_links, min_cosine), schema, cell_size, stage
        )
        link_summaries = stage(traversal_links.unionByName(hierarchy.bulk_links()))
        degrees = points.join(
            aggregate(link_summaries, ["point"], n_links=F.sum("n_links")),
            "point",
            "left",
        )
        degrees = degrees.selectExpr(
            *_VECTOR_COLUMNS,
            "vec_id AS other",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        valid_rows = stage(
            skew_aware_join(
                df.where(_VALID_VECTOR_FILTER), degrees, _VECTOR_COLUMNS
            ).drop(*_VECTOR_COLUMNS)
        )

        links = link_summaries.select("node", "other").union(
            valid_rows.select("vec_id", "other")
        )
        components = connected_components(links, stage).withColumnRenamed(
            "node", "vec_id"
        )
        invalid_rows = df.where(f"({_VALID_VECTOR_FILTER}) IS NOT TRUE").selectExpr(
            "vec_id", "0L AS n_links"
        )
        result = (
            valid_rows.drop("other")
            .unionByName(invalid_rows)
            .join(components, "vec_id", "left")
        )
        result = result.select(
            "vec_id", "n_links", coalesce("component", "vec_id").alias("component_id")
        )
        return materialize_result(
            result.withColumn("kept", expr("vec_id <=> component_id")), "embeddings"
        )


def similar_pairs(
    vectors: DataFrame, min_cosine: float = 0.93, cell_size: int = 4096
) -> DataFrame:
    """Return (vec_id, other_id, cosine) for each pair of distinct vectors that `find_near_duplicate_vectors` links.

    Identical vectors are represented by their smallest id, and each pair lists the smaller id first.
    """
    with workspace(vectors.sparkSession, "embeddings") as stage:
        hierarchy = _partition_into_cells(
            _deduplicate_points(vectors, stage),
            min_cosine,
            cell_size,
            stage,
            in_bulk=False,
        )
        schema = "vec_id bigint, other_id bigint, cosine double"
        pairs = hierarchy.traverse(
            partial(_list_pairs, min_cosine), schema, cell_size, stage
        )
        return materialize_result(pairs, "similar-pairs")


def _deduplicate_points(df: DataFrame, stage: Stage) -> DataFrame:
    distinct = aggregate(
        df.where(_VALID_VECTOR_FILTER),
        _VECTOR_COLUMNS,
        vec_id=F.min("vec_id").cast("bigint"),
        copies=count("*"),
    )
    return stage(distinct.withColumn("point", monotonically_increasing_id()))


def _normalise_vector(vector: str) -> Column:
    """L2-normalise a vector column, first scaling by its largest absolute value to avoid overflow when squaring."""
    return expr(f"""aggregate({vector}, 0D, (most, x) -> greatest(most, abs(x)), most ->
        aggregate({vector}, 0D, (sum, x) -> sum + (x / most) * (x / most), sum ->
            transform({vector}, x -> x / most / sqrt(sum))))""")


def _euclidean_distance(vector: Column | str, other: Column | str) -> Column:
    return F.aggregate(
        zip_with(vector, other, lambda a, b: a - b),
        lit(0.0),
        lambda acc, x: acc + x * x,
        sqrt,
    )


@dataclass(frozen=True)
class _Hierarchy:
    """The upper levels of the tree, stored as DataFrames.

    `placed`: each point with the `node` of its cell.
    `members`: each point with every non-root `node` that contains it.
    `undecided`: candidate (one, other) cell pairs that still need traversal.
    `linked`: (one, other) node pairs whose point pairs are all known to match.
    """

    placed: DataFrame
    members: DataFrame
    undecided: DataFrame
    linked: DataFrame

    def traverse(
        self, process_pair: Callable, schema: str, cell_size: int, stage: Stage
    ) -> DataFrame:
        """Apply `process_pair` to each candidate cell pair and return the combined output.

        All pairs between two groups of cells form one tile, so a cell is shuffled and its tree is built
        once per group it is compared with, rather than once per cell pair.
        """
        distribute_package(self.placed.sparkSession)
        sizes = aggregate(self.placed, ["node", "label"], size=count("*"))
        # With fewer groups than this, a single label would have too few tiles to use all cores.
        min_groups = lit(
            4 * self.placed.sparkSession.sparkContext.defaultParallelism**0.5
        )
        n_groups = ceil(
            greatest(F.sum("size") / (CELLS_PER_GROUP * cell_size), min_groups)
        )
        sizes = with_group_totals(sizes, ["label"], n_groups=n_groups)
        groups = stage(
            sizes.select(
                "node",
                xxhash64("label", pmod(xxhash64("node"), "n_groups")).alias("group"),
            )
        )
        pairs = self.undecided.selectExpr("one.node AS one", "other.node AS other")
        for side in ("one", "other"):
            pairs = skew_aware_join(pairs, groups.toDF(side, f"{side}_group"), [side])
        tile_key = [
            "least(one_group, other_group) AS low",
            "greatest(one_group, other_group) AS high",
        ]
        tile_cells = pairs.selectExpr(
            *tile_key, "stack(2, one, other, other, NULL) AS (node, partner)"
        )
        tile_cells = aggregate(
            tile_cells, ["low", "high", "node"], partners=collect_list("partner")
        )

        member = struct("vec_id", "point", "copies", "embedding")
        cells = aggregate(
            self.placed, ["node"], members=sort_array(collect_list(member))
        )

        def traverse_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _process_tile(process_pair, batches)

        return (
            tile_cells.join(cells, "node")
            .groupBy("low", "high")
            .applyInArrow(traverse_tile, schema)
        )

    def bulk_links(self) -> DataFrame:
        """Return link counts and connecting edges for the bulk-linked nodes as (point, n_links, node, other)."""
        cross_pairs = self.linked.where("one.node <> other.node")
        symmetric_pairs = self.linked.union(cross_pairs.select("other", "one"))
        aggregations = {
            "partners": F.sum("other.n_rows"),
            "with_itself": expr("any(one.node = other.node)"),
        }
        link_counts = skew_aware_join(
            self.members,
            aggregate(symmetric_pairs, ["one.node", "one.first_id"], **aggregations),
            ["node"],
        )
        link_counts = link_counts.selectExpr(
            "point",
            "partners - if(with_itself, copies, 0) AS n_links",
            "vec_id AS node",
            "first_id AS other",
        )
        cross_edges = cross_pairs.selectExpr(
            "one.first_id AS node", "other.first_id AS other"
        )
        return link_counts.unionByName(cross_edges, allowMissingColumns=True)


def _partition_into_cells(
    points: DataFrame, min_cosine: float, cell_size: int, stage: Stage, in_bulk: bool
) -> _Hierarchy:
    """Split nodes until each fits in a cell, using distance bounds to prune or bulk-link node pairs at each level."""
    if not -1 <= min_cosine <= 1 or cell_size < 1:
        raise ValueError(
            "the cosine must be from -1 to 1, and cells must hold something"
        )
    max_distance = float(distance(min_cosine))
    prune_distance = max_distance + DISTANCE_TOLERANCE
    bulk_distance = (
        max_distance - DISTANCE_TOLERANCE if in_bulk else -DISTANCE_TOLERANCE
    )
    aggregations = {
        "size": count("*"),
        "n_rows": F.sum("copies"),
        "first_id": F.min("vec_id"),
    }
    active_points = points.withColumn(
        "node", to_json(struct("label", size("embedding")))
    )
    nodes = stage(
        aggregate(
            active_points,
            ["node"],
            **aggregations,
            centre=lit(None).cast("array<double>"),
            radius=lit(2.0),
        )
    )
    pairs = nodes.select(_bounding_ball().alias("one"), _bounding_ball().alias("other"))
    leaf_dfs = []
    members = active_points.limit(0)
    linked = pairs.limit(0)
    while not (
        oversized := nodes.where(col("size") > cell_size).select(
            "node", "size", "radius"
        )
    ).isEmpty():
        leaf_dfs.append(
            skew_aware_join(active_points, oversized, ["node"], "left_anti")
        )
        active_points = stage(
            _split(
                skew_aware_join(active_points, oversized, ["node"]),
                cell_size,
                bulk_distance / 2,
            )
        )
        centre = first("centre", ignorenulls=True)
        nodes = stage(
            aggregate(
                active_points,
                ["parent", "node"],
                **aggregations,
                centre=centre,
                radius=F.max("gap"),
            )
        )
        child_pairs = stage(
            _expand_node_pairs(pairs, nodes, prune_distance, bulk_distance)
        )
        active_points = active_points.drop("parent", "centre", "gap")
        pairs = child_pairs.where("NOT all_close").drop("all_close")
        members = members.unionByName(active_points)
        linked = linked.unionByName(child_pairs.where("all_close").drop("all_close"))
    return _Hierarchy(
        reduce(DataFrame.unionByName, leaf_dfs, active_points), members, pairs, linked
    )


def _bounding_ball() -> Column:
    return struct("node", "centre", "radius", "n_rows", "first_id")


def _sample_centres(points: DataFrame, cell_size: int, hub_radius: float) -> DataFrame:
    """Return (node, size, hub, centres), sampling in hash order so that a centre remains a centre in its child node.

    If a centre has at least `HUB_CENTRES` centres (including itself) within `hub_radius`, and the node's
    radius exceeds `hub_radius`, the first such centre replaces them as the `hub`.
    """
    samples = top_n_per_group(
        points, ["node"], [xxhash64("embedding"), "point"], FANOUT
    )
    samples = samples.where(col("place") <= ceil(2 * col("size") / cell_size))
    centres = sort_array(
        collect_list(
            struct("place", "point", _normalise_vector("embedding").alias("unit"))
        )
    )

    def find_neighbours(centre: Column) -> Column:
        return F.filter(
            "centres",
            lambda other: _euclidean_distance(centre["unit"], other["unit"])
            <= hub_radius,
        )

    hubs = F.filter(
        "centres", lambda centre: size(find_neighbours(centre)) >= HUB_CENTRES
    )
    node_centres = aggregate(
        samples, ["node", "size"], centres=centres, radius=F.max("radius")
    )
    node_centres = node_centres.withColumn(
        "hub", when(col("radius") > hub_radius, get(hubs, 0))
    )
    return node_centres.select(
        "node",
        "size",
        "hub",
        array_except("centres", find_neighbours(col("hub"))).alias("centres"),
    )


def _split(points: DataFrame, cell_size: int, hub_radius: float) -> DataFrame:
    """Assign each point to a child `node` of its `parent`, recording the distance to the child's `centre` as `gap`."""
    distribute_package(points.sparkSession)
    n_blocks = ceil(col("size") / POINTS_PER_BLOCK)
    blocks = points.withColumn("block", pmod(xxhash64("point"), n_blocks)).drop(
        "size", "radius"
    )
    block_centres = _sample_centres(points, cell_size, hub_radius).select(
        col("node").alias("parent"),
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        "hub",
        "centres",
    )

    def assign_block(block: pa.Table, centres_table: pa.Table) -> pa.Table:
        (sample,), unit_vectors = centres_table.to_pylist(), _normalise_embeddings(
            block["embedding"].combine_chunks()
        )
        assignments = _assign_to_centres(
            block["point"].to_numpy(),
            unit_vectors,
            sample["centres"],
            sample["hub"],
            hub_radius,
        )
        return pa.table(dict(zip(block.column_names, block.columns)) | assignments)

    schema = StructType(
        [
            *blocks.schema,
            *StructType.fromDDL("place bigint, gap double, is_centre boolean"),
        ]
    )
    assigned = (
        blocks.groupBy("node", "block")
        .cogroup(block_centres.groupBy("parent", "block"))
        .applyInArrow(assign_block, schema)
    )
    return assigned.select(
        *(name for name in blocks.columns if name not in ("node", "block")),
        col("node").alias("parent"),
        concat_ws("/", "node", "place").alias("node"),
        when(col("is_centre"), _normalise_vector("embedding")).alias("centre"),
        "gap",
    )


def _normalise_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to L2-normalised matrix rows. The task-local equivalent of `_normalise_vector`."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_to_centres(
    point_ids: np.ndarray,
    unit_vectors: np.ndarray,
    centres: list,
    hub: dict | None,
    hub_radius: float,
) -> dict:
    """Assign each point to the hub if within `hub_radius`, else to the nearest centre. Return (place, gap, is_centre).

    Distances within `DISTANCE_TOLERANCE` are treated as ties and broken by a hash, so even vectors with the
    same direction are split. If the hub replaced all centres, points outside it get `place` 0 and a null `gap`.
    """
    candidates = [*centres, hub] if hub else centres
    centre_ranks, centre_ids, centre_vectors = (
        np.array([centre[name] for centre in candidates])
        for name in ("place", "point", "unit")
    )
    tie_breakers = mix64(
        mix64(point_ids.astype(np.uint64))[:, None] + centre_ids.astype(np.uint64)
    )
    costs = (
        distance(unit_vectors @ centre_vectors.T)
        + DISTANCE_TOLERANCE * (tie_breakers % 1024) / 1024
    )
    if hub:
        costs[:, -1] = np.where(
            np.linalg.norm(unit_vectors - centre_vectors[-1], axis=1) <= hub_radius,
            -1,
            np.inf,
        )
    costs[point_ids[:, None] == centre_ids] = -2
    best = costs.argmin(axis=1)
    is_unassigned = np.isinf(costs).all(axis=1)
    return {
        "place": np.where(is_unassigned, 0, centre_ranks[best]),
        "gap": pa.array(
            np.linalg.norm(unit_vectors - centre_vectors[best], axis=1),
            mask=is_unassigned,
        ),
        "is_centre": point_ids == centre_ids[best],
    }


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, prune_distance: float, bulk_distance: float
) -> DataFrame:
    """Replace split nodes with their children and keep the pairs whose bounding balls are within `prune_distance`.

    A pair is `all_close` if the maximum distance between its balls is at most `bulk_distance`.
    """
    children = nodes.select("parent", _bounding_ball().alias("child"))
    pairs = pairs.withColumn("twins", expr("one.node = other.node"))
    for side in ("one", "other"):
        pairs = skew_aware_join(
            pairs.withColumn("parent", col(f"{side}.node")),
            children,
            ["parent"],
            "left",
        )
        pairs = pairs.withColumn(side, coalesce("child", side)).drop("parent", "child")
    centre_distance = _euclidean_distance("one.centre", "other.centre")
    radius_sum = col("one.radius") + col("other.radius")
    in_range = coalesce(centre_distance - radius_sum <= prune_distance, lit(True))
    candidates = pairs.where(in_range & expr("NOT twins OR one.node <= other.node"))
    return candidates.select(
        "one",
        "other",
        coalesce(centre_distance + radius_sum <= bulk_distance, lit(False)).alias(
            "all_close"
        ),
    )


class _Cell:
    """The members of a cell, with their cover tree."""

    def __init__(self, members: pa.StructArray):
        self.ids, self.points, self.copies = (
            members.field(name).to_numpy() for name in ("vec_id", "point", "copies")
        )
        self.tree = CoverTree(_normalise_embeddings(members.field("embedding")))
        self.rows_per_node = [
            np.bincount(level.node_of, self.copies).astype(np.int64)
            for level in self.tree.levels
        ]


def _process_tile(
    process_pair: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells, candidates_by_node = {}, {}
    for batch in batches:
        nodes = batch["node"].to_pylist()
        cells |= {
            node: _Cell(members.values)
            for node, members in zip(nodes, batch["members"])
        }
        candidates_by_node |= zip(nodes, batch["partners"].to_pylist())
    for node, candidates in candidates_by_node.items():
        for other in candidates:
            yield from process_pair(
                [cells[name] for name in dict.fromkeys([node, other])]
            )


def _list_pairs(min_cosine: float, cells: list[_Cell]) -> Iterator[pa.RecordBatch]:
    for left, right, cosines in find_close_pairs(
        cells[0].tree, cells[-1].tree, min_cosine
    ):
        ids = np.sort([cells[0].ids[left], cells[-1].ids[right]], axis=0)
        yield pa.record_batch({"vec_id": ids[0], "other_id": ids[1], "cosine": cosines})


def _summarise_links(min_cosine: float, cells: list[_Cell]) -> Iterator[pa.RecordBatch]:
    """Yield each linked point's link count (including duplicates) and component id within this cell pair."""
    columns = zip(*((cell.ids, cell.points, cell.copies) for cell in cells))
    ids, points, copies = map(np.concatenate, columns)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    points = points[order]
    copies = copies[order]
    inverse_order = np.argsort(order)
    n_links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    left_cell, right_cell = cells[0], cells[-1]
    indices_by_cell = {
        left_cell: inverse_order[: len(left_cell.ids)],
        right_cell: inverse_order[-len(right_cell.ids) :],
    }

    def add_links(
        cell: _Cell, depth: int, nodes: np.ndarray, match_counts: np.ndarray
    ) -> np.ndarray:
        """Increment link counts for these nodes' points, union them with their centres, and return the centre indices."""
        level = cell.tree.levels[depth]
        indices = indices_by_cell[cell]
        increments = np.bincount(nodes, match_counts, len(level.centres)).astype(
            np.int64
        )[level.node_of]
        n_links[indices] += increments
        merge_labels(
            labels,
            indices[increments > 0],
            indices[level.centres[level.node_of[increments > 0]]],
        )
        return indices[level.centres[nodes]]

    for depth, left, right, _ in find_close_nodes(
        left_cell.tree, right_cell.tree, min_cosine
    ):
        is_self_pair = (left == right) & (left_cell is right_cell)
        left_centres = add_links(
            left_cell, depth, left, right_cell.rows_per_node[depth][right]
        )
        right_centres = add_links(
            right_cell,
            depth,
            right,
            left_cell.rows_per_node[depth][left] * ~is_self_pair,
        )
        merge_labels(labels, left_centres, right_centres)
        if is_self_pair.any():
            n_links[indices_by_cell[left_cell]] -= left_cell.copies * np.isin(
                left_cell.tree.levels[depth].node_of, left[is_self_pair]
            )
    yield pa.record_batch(
        {"point": points, "n_links": n_links, "node": ids, "other": ids[labels]}
    ).filter(n_links > 0)
