"""Test collocation mining against a brute-force reference that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from scorebook.llm import collocations, queries
from scorebook.llm.collocations import MiningConfig, mine_collocations
from scorebook.plain_sql import read_query_sql
from tests.llm.support import corpus, create_df
from tests.support.compare import assert_equals_sql, assert_rows_equal

SCHEMA = "doc_id bigint, text string, lang string"


def brute_force_collocations(rows: list[tuple], config: MiningConfig) -> list[tuple]:
    counts_by_lang, results = defaultdict(Counter), []
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            ngrams = [
                *zip(words),
                *zip(words, words[1:]),
                *zip(words, words[1:], words[2:]),
            ]
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, counts in counts_by_lang.items():
        frequent = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= config.min_count
        }
        subphrases = [
            (subphrase, count)
            for words, count in frequent.items()
            for subphrase in (words[:-1], words[1:])
        ]
        covered = {
            subphrase
            for subphrase, count in subphrases
            if 100 * count >= config.covered_percent * counts[subphrase]
        }
        n_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        for words in frequent.keys() - covered:
            splits = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, split = min(
                (10**6 * counts[words] ** 2 // (split[0] * split[1]), k, split)
                for k, split in enumerate(splits)
            )
            scored.append((" ".join(words), counts[words], *split, n_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return results


@pytest.fixture(scope="module")
def phrase_rows() -> list[tuple]:
    """Documents whose top `aa` bigrams are all covered by lower-scoring phrases, forcing multiple iterations."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    fragments = (
        words * 4
        + [" ".join(rng.choices(words, k=rng.randint(2, 4))) for _ in range(30)]
        + list(".,\n") * 5
    )
    rows = [
        (
            n,
            " ".join(rng.choices(fragments, k=80)),
            rng.choice(["aa", "bb", "bb", None]),
        )
        for n in range(200)
    ]
    return rows + [
        (n, f"w1 rare{n} pair{n}. " * (4 + n % 3) + f"rare{n}. " * (n // 9), "aa")
        for n in range(90)
    ]


@pytest.fixture
def frontiers(monkeypatch) -> list[int]:
    """Record the number of bigrams expanded in each iteration."""
    sizes = []
    count_triples = collocations._count_triples

    def spy_count_triples(texts, frontier, config):
        sizes.append(frontier.select("lang", "phrase").distinct().count())
        return count_triples(texts, frontier, config)

    monkeypatch.setattr(collocations, "_count_triples", spy_count_triples)
    return sizes


@pytest.mark.parametrize("most_words", [collocations.MAX_FILTER_WORDS, 1])
def test_finds_top_phrases_without_expanding_all_bigrams(
    spark, phrase_rows, frontiers, monkeypatch, most_words
):
    monkeypatch.setattr(collocations, "MAX_FILTER_WORDS", most_words)
    config = MiningConfig(top=8, min_count=3)
    assert_rows_equal(
        mine_collocations(corpus(spark, phrase_rows, SCHEMA), config),
        brute_force_collocations(phrase_rows, config),
    )
    all_bigrams = [
        row
        for row in brute_force_collocations(phrase_rows, MiningConfig(10**6, 3, 101))
        if row[2].count(" ") == 1
    ]
    assert len(frontiers) > 1 and sum(frontiers) < 0.7 * len(all_bigrams)


@pytest.mark.parametrize(
    "mining", [MiningConfig(1, 5, 30), MiningConfig(150, 2, 80), MiningConfig(10**6, 4)]
)
def test_matches_brute_force_across_configs(spark, phrase_rows, mining):
    assert_rows_equal(
        mine_collocations(corpus(spark, phrase_rows, SCHEMA), mining),
        brute_force_collocations(phrase_rows, mining),
    )


def test_handles_edge_case_rows_long_texts_and_ties_at_cutoff(spark):
    tied_text = ". ".join(
        f"{word} {word}2"
        for word in ["b", "a", "é", "É", "😀", "￮", "a\x01", "Z", "a!x"]
    )
    rows = [
        (1, None, "xx"),
        (2, "", None),
        (3, "...", "yy"),
        (None, "La la\tLA la la\x0bla", "und"),
    ] * 3
    rows += [
        (4, "la " * 300_000, None),
        *[(5, tied_text, "")] * 3,
        *[(6, "one two three four", "zz")] * 3,
    ]
    config = MiningConfig(top=8, min_count=3)
    assert_rows_equal(
        mine_collocations(corpus(spark, rows, SCHEMA), config),
        brute_force_collocations(rows, config),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**12, 9 * 10**12, 3 * 10**12),
        (10**15,) * 3,
        (1, 2**62, 2**62),
    ]
    scores_df = create_df(spark, counts, "a bigint, l bigint, r bigint").select(
        collocations.score("a", "l", "r")
    )
    assert_rows_equal(scores_df, [(999_999,), (333_333,), (1_000_000,), (0,)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(mine_collocations(corpus(spark, [], SCHEMA)), [])


def test_query_matches_sql_on_realistic_documents(spark, large_dir):
    assert_equals_sql(
        queries.phrase_collocations(spark, large_dir),
        large_dir,
        read_query_sql(queries.phrase_collocations),
    )
