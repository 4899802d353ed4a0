"""Test MinHash sketch guarantees, and near-duplicate detection against an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from scorebook.llm import near_dedup, queries
from scorebook.llm.blocks import RaggedArray, mix64
from scorebook.llm.components import connected_components as spark_components
from scorebook.llm.near_dedup import SimilarityConfig, near_duplicates
from scorebook.llm.sketches import compute_sketches
from scorebook.llm.workspace import workspace
from tests.llm.support import (
    corpus,
    create_df,
    generate_words,
    find_connected_components,
    split_words,
)
from tests.support.compare import assert_rows_equal, read_table_rows


def get_shingles(text: str | None, width: int) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    }


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_shingles), (
            right_id,
            right_shingles,
        ) in itertools.combinations(candidates, 2)
        if 180 * len(left_shingles & right_shingles)
        >= 80 * (len(left_shingles) + len(right_shingles))
    ]
    component = find_connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = mix64(np.arange(200 * size, dtype=np.uint64)).reshape(200, size)
    subsets = hashes[:, : size * 4 // 5]
    full_sketches, subset_sketches = (
        compute_sketches(RaggedArray(sets.ravel(), np.full(200, sets.shape[1])), 288)
        for sets in (hashes, subsets)
    )
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < np.iinfo(np.uint64).max
    assert abs(similarity.mean() - 0.8) < 0.01
    assert similarity.std() < 1.2 * (0.8 * 0.2 / 288) ** 0.5


@pytest.mark.parametrize("width", [2, 5])
def test_edge_case_rows(spark, width):
    long_text = " ".join(generate_words(random.Random(4), 50_000))

    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + width - 1))

    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One"),
        (6, "oNE\t"),
        (7, "one one"),
        (8, "É"),
        (9, "é"),
    ]
    rows += [
        (10, make_text("a", 100)),
        (11, make_text("a", 80)),
        (12, make_text("b", 100)),
        (13, make_text("b", 79)),
    ]
    rows += [
        (14, make_text("a", 64)),
        (-5, long_text),
        (15, f"{long_text} more"),
        (15, f"{long_text} more"),
    ]
    rows += [
        (None, "one"),
        (16, "one"),
        (16, make_text("b", 99)),
        (17, "la " * 30),
        (18, "la " * 7),
    ]
    assert_rows_equal(
        near_duplicates(corpus(spark, rows), SimilarityConfig(width)),
        brute_force_dedup(rows, width),
    )


def test_splitting_clusters_into_small_blocks_preserves_matches(spark):
    rng = random.Random(5)
    original = generate_words(rng, 100)
    boilerplate = generate_words(rng, 60)
    texts = [original] * 30 + [
        boilerplate + generate_words(rng, rng.randint(5, 25)) for _ in range(80)
    ]
    for _ in range(200):
        variant = list(rng.choice(texts))
        for word in generate_words(rng, rng.randint(1, 7)):
            variant[rng.randrange(len(variant))] = word
        texts.append(variant)
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    assert_rows_equal(
        near_duplicates(corpus(spark, rows), SimilarityConfig(2, block_documents=16)),
        brute_force_dedup(rows, 2),
    )


def test_hot_bucket_of_templated_texts_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = near_dedup._verify

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", count_and_verify)
    template = " ".join(generate_words(random.Random(14), 85))
    rows = [
        (doc_id, template + "".join(f" own{doc_id}x{i}" for i in range(15)))
        for doc_id in range(600)
    ]
    assert (
        near_duplicates(corpus(spark, rows), SimilarityConfig(2, block_documents=32))
        .where("kept")
        .count()
        == 600
    )
    assert candidate_counts[0] < 5 * 600 and candidate_counts[1] == 0


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(100)] + [
        (500, leaf) for leaf in range(200, 300)
    ]
    with workspace(spark, "test") as stage:
        result_df = spark_components(
            create_df(spark, edges, "node bigint, other bigint"), stage
        )
        assert_rows_equal(
            result_df,
            find_connected_components(
                {node for edge in edges for node in edge}, edges
            ).items(),
        )


def test_empty_corpus(spark):
    assert_rows_equal(near_duplicates(corpus(spark, [])), [])


def test_query_on_realistic_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.minhash_near_dedup(spark, sample_dir), brute_force_dedup(rows, 2)
    )
