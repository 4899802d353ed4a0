"""Test text statistics against a pure Python reference, and learned rules against held-out labels."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter
from dataclasses import astuple
from statistics import pstdev

import numpy as np
import pandas as pd
import pytest

from scorebook.llm import quality, queries
from scorebook.llm.__main__ import main
from scorebook.llm.decision_list import learn_decision_list
from tests.llm.support import corpus, create_df, generate_words, split_words
from tests.support.compare import assert_rows_equal, read_table_rows, collect_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_base_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_of_edge_case_and_random_texts(spark):
    rng = random.Random(9)
    texts = [
        None,
        "",
        "\n \n \n",
        "a",
        "a a a",
        "a a a a",
        "😀 <é>\x1c\n😀 <é>\x1c",
        "x\r\nx\nx\r",
        "a b c",
        "a b c",
    ]
    texts += [" ".join(generate_words(rng, count)) for count in (49, 50, 700_000)]
    texts += [
        "".join(rng.choices(["a", "b#", " ", " ", "\n", "\x0b"], k=rng.randrange(300)))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), (3, "a"), (3, "b"), (None, "no id")]
    assert_rows_equal(
        quality.text_statistics(corpus(spark, rows)).select(BASE_COLUMNS),
        [compute_base_statistics(*row) for row in rows],
    )


def test_learns_conjunctions_from_noisy_labels_and_applies_them_in_spark(spark):
    rng = np.random.default_rng(1)
    training, held_out = (
        pd.DataFrame(rng.random((3000, 4)), columns=list("abcd")) for _ in range(2)
    )
    label_expr = "a > 0.85 or (b > 0.6 and c <= 0.3)"
    rules = learn_decision_list(
        training, training.eval(label_expr) ^ (rng.random(3000) < 0.03)
    )
    predictions_df = spark.createDataFrame(held_out).withColumn(
        "rule", rules.first_rule()
    )
    assert (
        predictions_df.where(f"(rule IS NOT NULL) = ({label_expr})").count()
        > 0.98 * 3000
    )
    assert len(rules.rules) <= 6


def filter_by_rule(rule: list[tuple], rows: list[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if all(
            (row[feature] > threshold) == above for feature, above, threshold in rule
        )
    ]


def count_bad_rows(rows: list[dict]) -> int:
    return sum(row["bad"] for row in rows)


def grow_rule(rows: list[dict], features: str) -> list[tuple]:
    """Grow a rule greedily, searching every threshold of every feature for the highest gain at each step."""
    candidates = []
    for feature, above in itertools.product(features, (True, False)):
        for included, excluded in itertools.pairwise(
            sorted({row[feature] for row in rows}, reverse=above)
        ):
            condition = (feature, above, (included + excluded) / 2)
            if n_bad := count_bad_rows(covered := filter_by_rule([condition], rows)):
                gain = n_bad * math.log2(
                    n_bad / len(covered) / (count_bad_rows(rows) / len(rows))
                )
                candidates.append(
                    (
                        gain,
                        abs(included - excluded) / pstdev(row[feature] for row in rows),
                        condition,
                    )
                )
    gain, _, best = max(
        candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
    )
    return (
        [best, *grow_rule(filter_by_rule([best], rows), features)] if gain > 0 else []
    )


def learn_covering_rules(rows: list[dict], features: str) -> list[list[tuple]]:
    pruning_set = [
        row
        for bad in (False, True)
        for row in [row for row in rows if row["bad"] == bad][2::3]
    ]
    unpruned_rule = grow_rule([row for row in rows if row not in pruning_set], features)
    scores = {}
    for length in range(1, len(unpruned_rule) + 1):
        covered = filter_by_rule(unpruned_rule[:length], pruning_set)
        scores[length] = (
            2 * count_bad_rows(covered) - len(covered),
            -length if covered else length,
        )
    rule = unpruned_rule[: max(scores, key=scores.get, default=0)]
    covered = filter_by_rule(rule, rows)
    if (
        not rule
        or count_bad_rows(covered) < 2
        or 2 * count_bad_rows(covered) <= len(covered)
    ):
        return []
    return [
        rule,
        *learn_covering_rules([row for row in rows if row not in covered], features),
    ]


@pytest.mark.parametrize("seed", range(8))
def test_rule_growing_and_pruning_match_exhaustive_threshold_search(seed):
    rng = np.random.default_rng(seed)
    training = pd.DataFrame(rng.random((120, 3)), columns=list("abc"))
    is_bad = training.eval("a > 0.8 or (b > 0.5 and c <= 0.4)") ^ (
        rng.random(120) < 0.1
    )
    rules = [
        [astuple(condition) for condition in rule]
        for rule in learn_decision_list(training, is_bad).rules
    ]
    assert rules and rules == learn_covering_rules(
        training.assign(bad=is_bad).to_dict("records"), "abc"
    )


def test_breaks_gain_ties_by_margin_then_column_order():
    training = pd.DataFrame(
        {"narrow": [0, 1, 2, 3], "wide": [0, 1, 8, 9], "also_wide": [0, 1, 8, 9]}
    )
    ((condition,),) = learn_decision_list(training, [False, False, True, True]).rules
    assert astuple(condition) == ("wide", True, 4.5)


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, None), (None, 0), (2, 0), (2, 1), (9, 1)]]
)
def test_applies_only_fixed_rules_without_usable_labels(spark, labels):
    text = " ".join(generate_words(random.Random(10), 80))
    stats_df = quality.text_statistics(
        corpus(spark, [(1, text), (2, text.upper()), (3, None)])
    )
    rules = quality.learn_quality_rules(
        stats_df, create_df(spark, labels, LABELS_SCHEMA)
    )
    result_df = quality.apply_quality_rules(stats_df, rules)
    assert_rows_equal(
        result_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)]
    )


def test_empty_corpus(spark):
    stats_df = quality.text_statistics(corpus(spark, []))
    rules = quality.learn_quality_rules(
        stats_df, create_df(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert_rows_equal(quality.apply_quality_rules(stats_df, rules), [])


def test_query_on_realistic_documents(spark, large_dir):
    result = queries.quality_rules(spark, large_dir).toArrow()
    documents = read_table_rows(large_dir, "documents")
    assert_rows_equal(
        result.select(BASE_COLUMNS),
        [compute_base_statistics(row["doc_id"], row["text"]) for row in documents],
    )
    predictions = collect_tuples(result.select(["doc_id", "base_failed", "kept"]))
    assert not any(failed and kept for _, failed, kept in predictions)
    held_out = {
        doc_id: kept
        for doc_id, failed, kept in predictions
        if not failed and zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    labels = read_table_rows(large_dir, "labels")
    is_correct = [
        held_out[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in held_out
    ]
    assert np.mean(is_correct) > 0.99


def test_cli_writes_query_output(spark, sample_dir, tmp_path):
    main(["quality_rules", sample_dir, str(tmp_path / "verdicts")], spark)
    assert len(pd.read_parquet(tmp_path / "verdicts")) == len(
        read_table_rows(sample_dir, "documents")
    )
