"""Test source mix targets, shard quotas and document slices against sequential reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from scorebook.llm import queries
from scorebook.llm.mixing import MixConfig, plan_mix
from tests.llm.support import corpus, split_words
from tests.support.compare import assert_rows_equal, read_table_rows, collect_tuples
from tests.support.spark import plan_of

SCHEMA = "doc_id bigint, text string, source string"
SMALL_MIX = replace(queries.DEFAULT_MIX_CONFIG, block_words=4, shard_blocks=25)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(8)
    sources = rng.choices(
        ["big", "B", "a", "é", "😀", "￮", None], [20, 2, 5, 5, 1, 3, 3], k=150
    )
    rows = [
        (doc_id, "w " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (1, "other text", "a"),
        (None, "no id", "a"),
        (200, None, "void"),
        (201, "w " * 900, "big"),
    ]


def compute_source_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: targets.get(source, weights.get(source, 0) * words_per_weight)
                for source in sources
            }
        targets |= {source: 2.0 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(corpus(spark, make_edge_case_rows(), SCHEMA), SMALL_MIX)


def test_quotas_match_sequential_block_allocation(mix):
    targets = compute_source_targets(make_edge_case_rows())
    allocated = Counter()
    quotas = Counter()
    for block in range(round(sum(targets.values()) / SMALL_MIX.block_words)):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        quotas[block // SMALL_MIX.shard_blocks, next_source] += 1
    assert_rows_equal(
        mix.quotas.where("quota > 0"), [(*key, quota) for key, quota in quotas.items()]
    )
    assert_rows_equal(
        mix.documents.select("source", "target").distinct(), targets.items()
    )


def test_slices_fill_quotas_without_reusing_words_within_an_epoch(mix):
    sizes = {row[:3]: row[3] for row in collect_tuples(mix.documents)}
    shard_words, usage_counts = Counter(), Counter()
    for shard, doc_id, version, source, epoch, first_word, n_words in collect_tuples(
        mix.pieces
    ):
        assert (
            epoch < 2
            and 0 <= first_word < first_word + n_words <= sizes[doc_id, version, source]
        )
        shard_words[shard, source] += n_words
        usage_counts.update(
            (doc_id, version, epoch, word)
            for word in range(first_word, first_word + n_words)
        )
    assert set(usage_counts.values()) == {1}
    for shard, source, quota in collect_tuples(mix.quotas):
        assert (
            0
            <= quota * SMALL_MIX.block_words - shard_words[shard, source]
            < SMALL_MIX.block_words
        )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    reordered_df = corpus(spark, make_edge_case_rows()[::-1], SCHEMA).repartition(5)
    assert_rows_equal(
        plan_mix(reordered_df, SMALL_MIX).pieces, collect_tuples(mix.pieces)
    )
    assert set(
        collect_tuples(plan_mix(reordered_df, replace(SMALL_MIX, seed=1)).pieces)
    ) != set(collect_tuples(mix.pieces))


def test_whole_documents_with_infeasible_source_weights(spark):
    rows = [
        (1, "a b c", "wanted"),
        (2, "d " * 50, "other"),
        (3, "e", None),
        (4, None, "wanted"),
    ]
    docs_df = corpus(spark, rows, SCHEMA)
    mixed_df = plan_mix(
        docs_df, MixConfig({"wanted": 3, None: 1}, max_epochs=3, block_words=1)
    ).whole_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert not re.search("Python|Pandas|Arrow", plan_of(mixed_df))
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source"), [rows[0], rows[2]] * 3
    )


def test_long_text_is_fully_counted_and_partially_sampled(spark):
    rows = [(1, "w " * 1_000_000, "a"), (2, "w " * 500_000, "b")]
    counts_df = plan_mix(
        corpus(spark, rows, SCHEMA), replace(queries.DEFAULT_MIX_CONFIG, block_words=10)
    ).words_taken()
    assert_rows_equal(
        counts_df.select("doc_id", "size", "taken"),
        [(1, 1_000_000, 1_607_140), (2, 500_000, 642_860)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_corpus(spark, rows):
    counts_df = plan_mix(
        corpus(spark, rows, SCHEMA), queries.DEFAULT_MIX_CONFIG
    ).words_taken()
    assert_rows_equal(
        counts_df.select("doc_id", "size", "target", "taken"),
        [(row[0], 0, 0.0, 0) for row in rows],
    )


def test_query_on_realistic_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    result = queries.source_mix(spark, sample_dir).toArrow()
    targets = compute_source_targets(rows)
    expected = [
        (doc_id, len(split_words(text)), targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows_equal(result.select(["doc_id", "size", "target"]), expected)
    for source, documents in result.to_pandas().groupby("source"):
        assert set(documents["source_size"]) == {documents["size"].sum()}
        assert (documents["taken"] <= 2 * documents["size"]).all()
        assert (
            abs(documents["taken"].sum() - targets[source])
            <= queries.DEFAULT_MIX_CONFIG.block_words
        )
