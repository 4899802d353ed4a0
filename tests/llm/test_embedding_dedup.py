"""Test cover tree invariants, and check embedding deduplication against a brute-force all-pairs reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scorebook.llm import cover_tree, embedding_dedup, queries
from scorebook.llm.cover_tree import (
    RADII,
    CoverTree,
    find_close_nodes,
    find_close_pairs,
)
from scorebook.llm.embedding_dedup import find_near_duplicate_vectors, similar_pairs
from tests.llm.support import corpus, find_connected_components
from tests.support.compare import assert_rows_equal, read_table_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_unit_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate unit vectors clustered around a few centres, with varying noise scales."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(8, dimensions))
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 0.01, 0.2, 0.3, 2], (count, 1)
    )
    vectors = centres[rng.integers(8, size=count)] + noise
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_similar_pairs(rows: list[tuple]) -> list[tuple]:
    """Return (left row index, right row index, cosine similarity) for every near-duplicate pair."""
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, label, vector)
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    }
    return [
        (i, j, cosine)
        for i in unit_vectors
        for j in unit_vectors
        if i < j
        and rows[i][2] == rows[j][2]
        and len(unit_vectors[i]) == len(unit_vectors[j])
        if (cosine := float(unit_vectors[i] @ unit_vectors[j])) >= 0.93
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    edges = [pair[:2] for pair in find_similar_pairs(rows)]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows)).tolist()
    component_ids = find_connected_components(
        {row[0] for row in rows}, [(rows[i][0], rows[j][0]) for i, j in edges]
    )
    return [
        (row[0], degree, component_ids[row[0]], component_ids[row[0]] == row[0])
        for row, degree in zip(rows, degrees)
    ]


def test_levels_satisfy_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_unit_vectors(600, 4))
    for radius, parents, level in zip(RADII, tree.levels, tree.levels[1:]):
        assert set(parents.centres) <= set(level.centres)
        assert level.radii.max() <= radius + 1e-9
        for start, count in zip(parents.first_child, parents.n_children):
            siblings = tree.points[level.centres[start : start + count]]
            assert (
                cover_tree.distance(siblings @ siblings.T)[np.triu_indices(count, 1)]
                > radius
            ).all()


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.9999])
def test_dual_traversal_finds_exactly_the_close_pairs(dimensions, min_cosine):
    query_tree = CoverTree(generate_unit_vectors(400, dimensions, 1))
    other_tree = CoverTree(generate_unit_vectors(300, dimensions, 2))
    for reference_tree in (query_tree, other_tree):
        pair_counts = np.zeros((400, len(reference_tree.points)), int)
        for left, right, _ in find_close_pairs(query_tree, reference_tree, min_cosine):
            np.add.at(pair_counts, (left, right), 1)
        pair_counts = (
            pair_counts + pair_counts.T + np.eye(400)
            if reference_tree is query_tree
            else pair_counts
        )
        assert (
            pair_counts == (query_tree.points @ reference_tree.points.T >= min_cosine)
        ).all()


@pytest.mark.parametrize("dimensions, most_per_pair", [(3, 0.05), (64, 1.15)])
def test_most_pairs_are_pruned_in_low_dimensions_and_compared_once_in_high(
    monkeypatch, dimensions, most_per_pair
):
    comparison_counts = []
    child_pairs = cover_tree._child_pairs

    def spy_child_pairs(*args):
        for batch in child_pairs(*args):
            comparison_counts.append(batch[2].size)
            yield batch

    monkeypatch.setattr(cover_tree, "_child_pairs", spy_child_pairs)
    points = np.random.default_rng(3).normal(size=(3000, dimensions))
    points[0] = points[-1]
    tree = CoverTree(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert list(find_close_pairs(tree, tree, 0.9999))
    assert sum(comparison_counts) < most_per_pair * 3000**2 / 2


@pytest.mark.parametrize("cell_size", [3, 4096])
def test_handles_edge_case_rows(spark, cell_size):
    vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 1.0],
    ]
    vectors += [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
        [1.0, 0.45],
    ]
    vectors += [[1.0, 0.9], *([float(scale), 0.0] for scale in range(2, 12))]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        rows[9],
        (13, [-2.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
        (50, [1.0, 0.0], 2),
        *[(51, [1.0, 0.0], None)] * 2,
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(corpus(spark, rows, SCHEMA), cell_size=cell_size),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("n_centres, with_hub", [(6, False), (6, True), (0, True)])
def test_assigns_points_to_hub_within_radius_else_nearest_centre(n_centres, with_hub):
    unit_vectors = np.unique(generate_unit_vectors(300, 4), axis=0)
    hub, *centres = (
        {"place": n + 1, "point": 30 * n, "unit": unit_vectors[30 * n]}
        for n in range(n_centres + 1)
    )
    assignments = embedding_dedup._assign_to_centres(
        np.arange(len(unit_vectors)),
        unit_vectors,
        centres,
        hub if with_hub else None,
        0.4,
    )
    for point_id, vector in enumerate(unit_vectors):
        candidates = (
            [hub] if with_hub and math.dist(vector, hub["unit"]) <= 0.4 else centres
        )
        scored = [
            (math.dist(vector, centre["unit"]), centre["place"], centre["point"])
            for centre in candidates
        ]
        distance, centre_index, centre_id = min(scored, default=(None, 0, None))
        assert (assignments["place"][point_id], assignments["is_centre"][point_id]) == (
            centre_index,
            point_id == centre_id,
        )
        assert assignments["gap"][point_id].as_py() == pytest.approx(distance)


def test_skewed_label_split_across_cells_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "POINTS_PER_BLOCK", 64)
    rows = [
        (vec_id, vector, min(vec_id % 5, 1))
        for vec_id, vector in enumerate(generate_unit_vectors(500, 6).tolist())
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(corpus(spark, rows, SCHEMA), cell_size=20),
        brute_force_dedup(rows),
    )
    distinct_rows = sorted(
        {(tuple(row[1]), row[2]): row for row in reversed(rows)}.values()
    )
    expected_pairs = [
        (distinct_rows[i][0], distinct_rows[j][0], cosine)
        for i, j, cosine in find_similar_pairs(distinct_rows)
    ]
    assert_rows_equal(
        similar_pairs(corpus(spark, rows, SCHEMA), cell_size=50), expected_pairs
    )


def generate_near_duplicates(count: int, seed: int) -> np.ndarray:
    vectors = 1 + np.random.default_rng(seed).normal(size=(count, 32)) * 0.03
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_two_trees_of_near_duplicates_match_as_single_node_pair():
    batches = list(
        find_close_nodes(
            CoverTree(generate_near_duplicates(500, 1)),
            CoverTree(generate_near_duplicates(500, 2)),
            0.93,
        )
    )
    assert [len(left) for _, left, _, _ in batches] == [1]


def test_large_near_duplicate_cluster_avoids_pairwise_cell_comparison(
    spark, monkeypatch
):
    tile_counts = []
    traverse = embedding_dedup._Hierarchy.traverse

    def spy_traverse(hierarchy, *args):
        tile_counts.append(hierarchy.undecided.count())
        return traverse(hierarchy, *args)

    monkeypatch.setattr(embedding_dedup._Hierarchy, "traverse", spy_traverse)
    borderline_vectors = 1 + np.random.default_rng(4).normal(size=(12, 32)) * 0.38
    vectors = [
        *generate_near_duplicates(600, 3).tolist(),
        *generate_near_duplicates(40, 3).tolist(),
        *borderline_vectors.tolist(),
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    assert_rows_equal(
        find_near_duplicate_vectors(corpus(spark, rows, SCHEMA), cell_size=40),
        brute_force_dedup(rows),
    )
    min_cells = 600 // 40
    assert tile_counts[0] < min_cells * (min_cells + 1) / 2


@pytest.mark.parametrize("min_cosine, n_links", [(0.5, 1), (math.nextafter(0.5, 1), 0)])
def test_similarity_threshold_is_inclusive(spark, min_cosine, n_links):
    vectors_df = corpus(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0, 1.0, 1.0, 1.0], 1)], SCHEMA
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, min_cosine).select("n_links"),
        [(n_links,)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicate_vectors(corpus(spark, [], SCHEMA)), [])


def test_query_on_realistic_vectors_with_near_duplicates(spark, sample_dir, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    rng = np.random.default_rng(5)
    for index, (_, vector, label) in enumerate(rows[:60] * 2, start=1):
        noise = rng.normal(size=len(vector)) * np.std(vector) * rng.uniform(0.1, 0.5)
        rows.append((-index, (vector + noise).tolist(), label))
    corpus(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force_dedup(rows)
    assert 60 < sum(not is_canonical for *_, is_canonical in expected) < 120
    assert_rows_equal(queries.embedding_near_dedup(spark, str(tmp_path)), expected)
