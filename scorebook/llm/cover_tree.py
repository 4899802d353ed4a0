"""A cover tree over a bounded set of unit vectors, with dual-tree traversal to find all close pairs.

Based on Beygelzimer, Kakade and Langford ("Cover trees for nearest neighbor", 2006): a level's centres
are also centres of all finer levels (nesting), a node's points lie within the level's radius of its centre
(covering), and siblings are further apart than that radius (separation). The radius halves at each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from scorebook.llm.blocks import concat_ranges

# Covering radii of the levels below the root. Below the last one, every point is its own leaf.
RADII = tuple(2.0**-level for level in range(6))
# Margin added to bounds, because deriving distances from cosines loses half the precision near zero.
DISTANCE_TOLERANCE = 1e-6
# Approximate number of node pairs processed per traversal batch.
PAIR_BATCH_SIZE = 1 << 18
# Number of row strips used to self-join a node's children, so little more than the upper triangle is computed.
TRIANGLE_STRIPS = 8


def distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class Level:
    """One tree level, storing each node's centre point index, covering radius and children in the next level.

    `node_of` maps each point to its node.
    """

    centres: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    node_of: np.ndarray


class CoverTree:
    def __init__(self, points: np.ndarray):
        self.points, self.levels = points, []
        centre_of = np.zeros(len(points), int)
        node_of = np.zeros(len(points), int)
        centres = np.zeros(1, int)
        distances = distance(points @ points[0])
        for radius in (*RADII, None):
            radii = np.zeros(len(centres))
            np.maximum.at(radii, node_of, distances)
            if radius is None:
                centre_of = np.arange(len(points))
            else:
                self._cover(node_of, centre_of, distances, radius)
            children, child_of = np.unique(
                node_of * len(points) + centre_of, return_inverse=True
            )
            counts = np.bincount(children // len(points))
            self.levels.append(
                Level(centres, radii, np.cumsum(counts) - counts, counts, node_of)
            )
            centres = children % len(points)
            node_of = child_of
        self.levels.append(Level(centres, *np.zeros((3, len(centres)), int), node_of))

    def _cover(
        self,
        node_of: np.ndarray,
        centre_of: np.ndarray,
        distances: np.ndarray,
        radius: float,
    ) -> None:
        """Greedily add centres within each node until every point is within `radius` of its centre."""
        outside = np.flatnonzero(distances > radius)
        outside = outside[np.argsort(node_of[outside], kind="stable")]
        for members in np.split(outside, np.flatnonzero(np.diff(node_of[outside])) + 1):
            points = self.points[members]
            uncovered = np.ones(len(members), bool)
            for index, centre in enumerate(members):
                if uncovered[index]:
                    cosines = points[index:] @ points[index]
                    neighbours = np.flatnonzero(
                        uncovered[index:] & (cosines >= 1 - radius**2 / 2)
                    )
                    covered = members[index + neighbours]
                    (
                        centre_of[covered],
                        distances[covered],
                        uncovered[index + neighbours],
                    ) = (centre, distance(cosines[neighbours]), False)


def find_close_nodes(
    one: CoverTree, other: CoverTree, min_cosine: float, in_bulk: bool = True
) -> Iterator[tuple]:
    """Yield batches of (depth, nodes of `one`, nodes of `other`, centre cosines) that cover each close pair once.

    A pair of subtrees is pruned if the distance between their centres exceeds the distance threshold
    plus both covering radii. With `in_bulk`, a node pair is emitted as soon as the bounds prove that all
    its point pairs are close; otherwise only leaf pairs are emitted. In a self-join, a node paired
    with itself represents all pairs of distinct points in that node.
    """
    max_distance = distance(min_cosine)
    root = np.zeros(1, int)

    def descend(depth: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        radii = one.levels[depth + 1].radii
        other_radii = other.levels[depth + 1].radii
        at_leaves = depth == len(RADII)
        for left_nodes, right_nodes, cosines in _child_pairs(
            one, other, depth, left, right
        ):
            bound = (
                max_distance
                + DISTANCE_TOLERANCE
                + radii[left_nodes]
                + other_radii[right_nodes]
            )
            is_candidate = cosines >= (min_cosine if at_leaves else 1 - bound**2 / 2)
            if one is other:
                is_candidate &= (
                    left_nodes < right_nodes if at_leaves else left_nodes <= right_nodes
                )
            left_ids, right_ids, cosines = (
                array[is_candidate]
                for array in np.broadcast_arrays(left_nodes, right_nodes, cosines)
            )
            upper_bound = distance(cosines) + radii[left_ids] + other_radii[right_ids]
            is_match = at_leaves | (
                in_bulk & (upper_bound <= max_distance - DISTANCE_TOLERANCE)
            )
            if is_match.any():
                yield depth + 1, left_ids[is_match], right_ids[is_match], cosines[
                    is_match
                ]
            if not is_match.all():
                yield from descend(depth + 1, left_ids[~is_match], right_ids[~is_match])

    return descend(0, root, root)


def find_close_pairs(
    one: CoverTree, other: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (points of `one`, points of `other`, cosines) for all pairs at or above `min_cosine`.

    In a self-join, each pair of distinct points is emitted once.
    """
    for depth, left, right, cosines in find_close_nodes(
        one, other, min_cosine, in_bulk=False
    ):
        yield one.levels[depth].centres[left], other.levels[depth].centres[
            right
        ], cosines


def _child_pairs(
    one: CoverTree, other: CoverTree, depth: int, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple]:
    """Expand node pairs into bounded batches of child pairs, with the cosine similarity of their centres."""
    level = one.levels[depth]
    other_level = other.levels[depth]
    starts = level.first_child[left]
    counts = level.n_children[left]
    other_starts = other_level.first_child[right]
    other_counts = other_level.n_children[right]

    def get_centre_vectors(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
        return tree.points[tree.levels[depth + 1].centres[nodes]]

    # Node pairs with many children justify their own matrix multiplication; the rest are batched together.
    sizes = counts * other_counts
    is_large = sizes >= 1024
    for pair in np.flatnonzero(is_large):
        columns = other_starts[pair] + np.arange(other_counts[pair])
        column_vectors = get_centre_vectors(other, columns).T
        is_self_pair = one is other and left[pair] == right[pair]
        n_strips = max(
            -(-sizes[pair] // PAIR_BATCH_SIZE), TRIANGLE_STRIPS if is_self_pair else 1
        )
        for rows in np.array_split(
            starts[pair] + np.arange(counts[pair]), min(n_strips, counts[pair])
        ):
            first_column = rows[0] - starts[pair] if is_self_pair else 0
            yield rows[:, None], columns[None, first_column:], get_centre_vectors(
                one, rows
            ) @ column_vectors[:, first_column:]
    small_pairs = np.flatnonzero(~is_large)
    batch_ids = np.cumsum(sizes[small_pairs]) * one.points.shape[1] // PAIR_BATCH_SIZE
    for batch in np.split(small_pairs, np.flatnonzero(np.diff(batch_ids)) + 1):
        pairs = np.repeat(batch, sizes[batch])
        row_offsets, column_offsets = np.divmod(
            concat_ranges(0, sizes[batch]), other_counts[pairs]
        )
        rows = starts[pairs] + row_offsets
        columns = other_starts[pairs] + column_offsets
        yield rows, columns, np.einsum(
            "ij,ij->i",
            get_centre_vectors(one, rows),
            get_centre_vectors(other, columns),
        )
