"""Test the suffix array and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import partial
from os.path import commonprefix

import pytest

from scorebook.llm import queries
from scorebook.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from scorebook.llm.suffix_array import build_suffix_array, with_common_prefixes
from scorebook.llm.workspace import workspace
from tests.llm.support import corpus, create_df, split_words
from tests.support.compare import assert_rows_equal, read_table_rows
from tests.support.spark import measure_shuffle_bytes

RESULT_COLUMNS = ["doc_id", "n_lines", "n_removed_lines", "text"]


def find_longest_previous_matches(texts: dict[int, str]) -> dict[int, list[int]]:
    """For each document and line, return the length of the longest run starting there that also starts earlier."""
    seen = defaultdict(list)
    matches = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        for position, line in enumerate(lines):
            suffix = lines[position:]
            matches[doc_id].append(
                max(
                    (len(commonprefix([suffix, previous])) for previous in seen[line]),
                    default=0,
                )
            )
            seen[line].append(suffix)
    return matches


def brute_force_dedup(rows: list[tuple], min_lines: int = 1) -> list[tuple]:
    matches = find_longest_previous_matches(
        {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    )
    results = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        runs = [
            range(start, start + length)
            for start, length in enumerate(matches[doc_id])
            if length >= min_lines
        ]
        removed = {
            position
            for run in runs
            if split_words("".join(lines[run.start : run.stop]))
            for position in run
        }
        deduped_text = "\n".join(
            line for position, line in enumerate(lines) if position not in removed
        )
        results.append((doc_id, len(lines), len(removed), text and deduped_text))
    return results


def test_suffix_array_and_common_prefixes(spark):
    rng = random.Random(6)
    sequences = [rng.choices([0, 1], k=rng.randint(1, 30)) for _ in range(20)] + [
        [0] * 31,
        [0, 1] * 15,
    ]
    first_occurrence = {}
    for sequence_id, items in enumerate(sequences):
        for position in range(len(items)):
            first_occurrence.setdefault(
                tuple(items[position:]), (sequence_id, position)
            )
    sorted_suffixes = [(), *sorted(first_occurrence)]
    expected = [
        (
            index,
            suffix[0],
            *first_occurrence[suffix],
            len(commonprefix([suffix, sorted_suffixes[index]])),
        )
        for index, suffix in enumerate(sorted_suffixes[1:])
    ]
    sequences_df = create_df(
        spark, enumerate(sequences), "sequence bigint, items array<bigint>"
    )
    with workspace(spark, "test") as stage:
        assert_rows_equal(
            with_common_prefixes(
                build_suffix_array(sequences_df, stage), sequences_df, stage
            ),
            expected,
        )


@pytest.mark.parametrize("block_suffixes", [7, 60])
def test_finds_maximal_runs_regardless_of_block_size(spark, block_suffixes):
    rng, texts = random.Random(block_suffixes), {}
    for doc_id in range(60):
        lines = rng.choices(
            ["a", "b", "", f"only {doc_id}"], [9, 6, 1, 1], k=rng.randint(1, 16)
        )
        texts[doc_id] = "\n".join(lines)
    expected = [
        (doc_id, line, length)
        for doc_id, lengths in find_longest_previous_matches(texts).items()
        for line, length in enumerate(lengths)
        if length
        and all(start + lengths[start] < line + length for start in range(line))
    ]
    runs_df = find_repeated_runs(corpus(spark, texts.items()), block_suffixes)
    assert_rows_equal(runs_df.selectExpr("doc_id", "inline(runs)"), expected)


@pytest.mark.parametrize("min_lines", [1, 2])
def test_edge_case_rows(spark, min_lines):
    notice = "all rights reserved\n\n}"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "\n\n\n"),
        (None, notice),
        (6, f"title\n{notice}"),
    ]
    rows += [
        (6, f"title\n{notice}"),
        (7, notice),
        (8, f"other\n{notice}\nend\n}}"),
        (9, "all rights reserved\r\n}"),
    ]
    rows += [
        (10, "x" * 200_000),
        (-1, "x" * 200_000),
        (11, "said it twice\nbetween\nsaid it twice"),
    ]
    docs_df = corpus(spark, rows)
    deduped_df = remove_repeated_lines(docs_df, min_lines)
    assert deduped_df.columns == [*docs_df.columns, "n_lines", "n_removed_lines"]
    assert_rows_equal(
        deduped_df.where("row = 'extra' AND runs = 'extra'").select(RESULT_COLUMNS),
        brute_force_dedup(rows, min_lines),
    )


def test_removes_short_duplicate_lines_but_keeps_blank_lines(spark):
    lines = {
        "Read on.": 1,
        "ß": 1,
        "完": 1,
        "7": 1,
        "-" * 10: 1,
        "": 0,
        " ": 0,
        " " * 99: 0,
        "}": 1,
        "* * *": 1,
    }
    rows = [(0, "\n".join(lines))]
    expected = [(0, len(lines), 0, "\n".join(lines))]
    for doc_id, (line, n_removed) in enumerate(lines.items(), 1):
        text = f"above {doc_id}\n{line}\nbelow {doc_id}"
        rows.append((doc_id, text))
        expected.append(
            (
                doc_id,
                3,
                n_removed,
                f"above {doc_id}\nbelow {doc_id}" if n_removed else text,
            )
        )
    assert_rows_equal(
        remove_repeated_lines(corpus(spark, rows)).select(RESULT_COLUMNS), expected
    )


def test_deduplicates_line_repeated_thousands_of_times(spark):
    deduped_df = remove_repeated_lines(corpus(spark, [(1, "\n".join(["la"] * 4000))]))
    assert_rows_equal(deduped_df.select(RESULT_COLUMNS), [(1, 4000, 3999, "la")])


def test_shuffle_size_scales_linearly_with_duplicate_lines(spark):
    def run_dedup(n_lines: int) -> None:
        text = "\n".join(f"line {i}" for i in range(n_lines))
        deduped_df = remove_repeated_lines(corpus(spark, [(1, text), (2, text)]))
        assert_rows_equal(
            deduped_df.select(RESULT_COLUMNS),
            [(1, n_lines, 0, text), (2, n_lines, n_lines, "")],
        )

    small_bytes, large_bytes = (
        measure_shuffle_bytes(spark, partial(run_dedup, n_lines))
        for n_lines in (50_000, 100_000)
    )
    assert large_bytes < 2.4 * small_bytes


def test_empty_corpus(spark):
    assert_rows_equal(remove_repeated_lines(corpus(spark, [])), [])


def test_query_on_realistic_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(queries.line_dedup(spark, sample_dir), brute_force_dedup(rows))
