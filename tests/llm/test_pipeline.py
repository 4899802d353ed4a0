"""Test the corpus pipeline stage by stage on edge-case rows, and end to end on realistic documents.

The abusive text is synthetic test data.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

import corpus_pipeline
from scorebook.llm.workspace import workspace
from tests.llm.support import (
    corpus,
    generate_words,
    find_connected_components,
    split_words,
)
from tests.support.compare import read_table_rows, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_stages(spark, rows: list[tuple], data_dir: str) -> dict[str, list[tuple]]:
    docs_df, results = corpus(spark, rows, SCHEMA), {}
    with workspace(spark, "test") as stage:
        for name, transform in corpus_pipeline.STAGES:
            assert not results or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            docs_df = stage(transform(spark, docs_df, data_dir))
            results[name] = collect_tuples(docs_df)
    return results


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(13)
    base_text, other_text, long_text = (
        " ".join(generate_words(rng, count)) for count in (200, 50, 300_000)
    )
    return {
        -1: f"{other_text} you pathetic idiot",
        -9: f"{base_text}\nshared footer line",
        -8: f"{other_text}\nshared footer line",
        -7: f"{base_text}\nshared footer line",
        -6: f"{base_text} postscript",
        -5: None,
        -4: "",
        -3: long_text,
        None: "a text without an id",
    }


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, texts):
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    results = run_stages(spark, [*rows, rows[-2]], sample_dir)
    ids = {
        name: Counter(row[0] for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert ids["toxicity"].keys() == texts.keys() - {-1}
    assert ids["toxicity"] - ids["line_dedup"] == {-7: 1}
    first_line = texts[-8].partition("\n")[0]
    assert (-8, first_line, None, None, len(first_line)) in results["line_dedup"]
    assert ids["line_dedup"] - ids["minhash_near_dedup"] == {-6: 1}
    assert set(results["source_mix"]) == {
        row for row in results["minhash_near_dedup"] if row[1]
    }
    assert (
        ids["bpe_round_trip"]
        == ids["source_mix"]
        <= ids["minhash_near_dedup"] + ids["minhash_near_dedup"]
    )
    assert all(
        n_tokens == len(token_ids) > 0
        for _, n_tokens, *_, token_ids in results["bpe_round_trip"]
    )


def test_drops_near_duplicates_after_line_dedup_removes_shared_lines(spark, tmp_path):
    rng, texts = random.Random(15), []
    for _ in range(40):
        lines = [generate_words(rng, 40) for _ in range(12)]
        for n_edits in (0, 1, 3, 40):
            edited = [list(line) for line in lines]
            for _ in range(n_edits):
                rng.choice(edited)[rng.randrange(40)] = f"edit{len(texts)}"
            texts.append("\n".join(map(" ".join, edited)))
    shingles = [
        set(zip(*(split_words(text)[start:] for start in range(5)))) for text in texts
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    expected_ids = set(find_connected_components(range(len(texts)), edges).values())

    docs_df = corpus(
        spark,
        [(doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with workspace(spark, "test") as stage:
        line_deduped_df = stage(
            corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
        )
        actual = collect_tuples(
            corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, str(tmp_path))
        )
        assert len(expected_ids) == 80 and set(actual) == {
            row for row in collect_tuples(line_deduped_df) if row[0] in expected_ids
        }

    unrelated_df = corpus(
        spark,
        [(doc_id, f"text {doc_id}", None, None, None) for doc_id in range(4)],
        SCHEMA,
    )
    assert (
        corpus_pipeline.drop_near_duplicates(spark, unrelated_df, str(tmp_path)).count()
        == 4
    )


def test_empty_corpus(spark, sample_dir):
    assert not any(run_stages(spark, [], sample_dir).values())


def test_removes_toxic_and_duplicate_texts_from_realistic_documents(spark, sample_dir):
    output_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, sample_dir).select("doc_id")
        )
    }
    texts = [
        row["text"]
        for row in read_table_rows(sample_dir, "documents")
        if row["doc_id"] in output_ids
    ]
    assert len(set(texts)) == len(texts) > 600
    toxic_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["toxic"]
    }
    assert len(toxic_ids & output_ids) < 0.25 * len(toxic_ids)
