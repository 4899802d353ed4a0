"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest

from scorebook.llm import queries
from scorebook.llm.substring_dedup import difference_cover, remove_repeated_passages
from scorebook.plain_sql import read_query_sql
from tests.llm.support import corpus, generate_words, split_words
from tests.support.compare import assert_equals_sql, assert_rows_equal


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def enumerate_passages(words):
        return enumerate(
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    min_doc_id = {}
    for doc_id, text in rows:
        for _, passage in enumerate_passages(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_id[passage] = min(doc_id, min_doc_id.get(passage, doc_id))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, passage in enumerate_passages(words)
            if doc_id is not None and min_doc_id[passage] < doc_id
        ]
        removed = {
            position for start in starts for position in range(start, start + width)
        }
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


@pytest.mark.parametrize("period", [*range(1, 33), 40, 64, 101])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


def test_minimum_passage_length_boundary_at_every_alignment(spark):
    rng, rows = random.Random(2), []
    for offset in range(31):
        for length in (49, 50, 51):
            passage = generate_words(rng, length)
            for prefix_length in (rng.randrange(31), offset):
                sentinel = f"fence{len(rows)}"
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [
                                *generate_words(rng, prefix_length),
                                sentinel,
                                *passage,
                                sentinel,
                            ]
                        ),
                    )
                )
    expected = brute_force_dedup(rows, 50)
    assert {row[2] for row in expected} == {0, 50, 51}
    assert_rows_equal(remove_repeated_passages(corpus(spark, rows)), expected)


def test_edge_case_rows(spark):
    rng = random.Random(3)
    passage, long_text = (
        " ".join(generate_words(rng, count)) for count in (60, 40_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, passage),
        (5, f"{passage} {passage}"),
        (5, f"{passage} {passage}"),
    ]
    rows += [
        (6, "\t" + passage.replace(" ", " \n")),
        (6, long_text),
        (7, passage.upper()),
        (8, f"x {long_text} y"),
    ]
    rows += [
        (-4, "la " * 200),
        (9, "la " * 50),
        (10, "la " * 49),
        (11, passage.replace(" ", " ")),
    ]
    assert_rows_equal(
        remove_repeated_passages(corpus(spark, rows)), brute_force_dedup(rows, 50)
    )


@pytest.mark.parametrize(("width", "period"), [(8, 7), (6, 6), (7, 1)])
def test_overlapping_repeats_with_two_word_vocabulary(spark, width, period):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(25))))
        for doc_id in range(40)
    ]
    assert_rows_equal(
        remove_repeated_passages(corpus(spark, rows), width, period),
        brute_force_dedup(rows, width),
    )


def test_empty_corpus(spark):
    assert_rows_equal(remove_repeated_passages(corpus(spark, [])), [])


def test_query_matches_plain_sql(spark, sample_dir):
    assert_equals_sql(
        queries.substring_dedup(spark, sample_dir),
        sample_dir,
        read_query_sql(queries.substring_dedup),
    )
