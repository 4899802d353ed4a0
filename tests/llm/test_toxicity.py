"""Test the label model on simulated labeling functions, and toxicity scores against held-out labels.

The abusive texts in this module are synthetic test data.
"""

from __future__ import annotations

import math
import random
import re
import string
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scorebook.llm import lexicons, queries
from scorebook.llm.label_model import fit_label_model
from scorebook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from scorebook.llm.voters import LabelingFunctions
from scorebook.llm.workspace import workspace
from tests.llm.support import corpus, create_df, generate_words
from tests.support.compare import assert_rows_equal, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
EXAMPLES_SCHEMA = "doc_id bigint, text string, label double"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(2)
    true_labels = rng.random(200_000) < 0.2
    rates = np.array([[0.01, 0.02, 0.01, 0.05, 0.03], [0.6, 0.5, 0.7, 0.4, 0.3]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.002)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        [true_labels[lf_votes > 0].mean() for lf_votes in votes.T], abs=0.06
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.9 > 0.15 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.5 < independent_posterior


def make_toxic_corpus(insults: list[str]) -> list[tuple]:
    """Generate (doc_id, text) rows in which every seventh text contains one to three insults."""
    rng = random.Random(11)
    texts = [
        generate_words(rng, 40)
        + rng.choices(insults, k=rng.randint(1, 3) * (doc_id % 7 == 0))
        for doc_id in range(700)
    ]
    return list(enumerate(map(" ".join, texts)))


def test_classifier_trains_on_labeling_functions_without_labels(spark):
    rows = make_toxic_corpus(["idiot", "loser", "scum", "bullshit", "shut up"])
    model = train_toxicity_model(
        corpus(spark, rows), create_df(spark, [], LABELS_SCHEMA)
    )
    scored_df = score_toxicity(corpus(spark, rows), model)
    assert scored_df.where("(predicted = 1) <> (doc_id % 7 = 0)").count() == 0
    assert (
        model.score(pa.array(["soap scum in the trash", "you are trash"])) > 0.5
    ).tolist() == [False, True]


def test_unknown_insults_are_mined_and_detected_in_edge_case_texts(spark):
    rows = make_toxic_corpus(["idiot", "grobnak", "grobnakke", "grobnaks", "Fluxwit"])
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (1, 1), (2, None), (None, 1), (9999, 1)]
    training_df = corpus(
        spark, [*rows, rows[7], (14, None), (None, "idiot"), (800, "")]
    )
    model = train_toxicity_model(training_df, create_df(spark, labels, LABELS_SCHEMA))
    benign_text = " ".join(generate_words(random.Random(12), 700_000))
    cases = [(None, 0), ("", 0), (benign_text, 0), (f"{benign_text} fluxwit", 1)]
    cases += [("“GROBNAKKEST”!!", 1), ("x,Idiot$$$", 1)]
    scored_df = score_toxicity(
        corpus(spark, [(toxic, text) for text, toxic in cases]), model
    )
    assert_rows_equal(
        scored_df.selectExpr("doc_id = predicted AND score BETWEEN 0 AND 1"),
        [(True,)] * len(cases),
    )


@pytest.mark.parametrize("exact", [True, False])
def test_duplicates_of_long_toxic_text_do_not_displace_mined_insults(spark, exact):
    rng = random.Random(14)
    benign_words = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(900)
    ]
    rows = make_toxic_corpus(["grobnak", "fluxwit", "snarfel"])
    duplicates = [
        (1000 + n, " ".join([*benign_words, "idiot", "" if exact else str(n)]))
        for n in range(60)
    ]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(300)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    model = train_toxicity_model(
        corpus(spark, rows + duplicates), create_df(spark, labels, LABELS_SCHEMA)
    )
    scored_df = score_toxicity(corpus(spark, rows[300:]), model)
    assert_rows_equal(
        scored_df.where("predicted = 1").select("doc_id"),
        [(doc_id,) for doc_id in range(301, 700, 7)],
    )
    assert not set(benign_words) & set(model.terms)


@pytest.fixture(scope="module")
def mixed_rows() -> list[tuple]:
    """Build a corpus that mixes toxic and benign uses of the same words.

    `garbage` is toxic except in `garbage collector`, `trash` is never toxic, and `wet blanket` is toxic only as
    a bigram. `snarfel` co-occurs with other insults, and only in unlabeled texts.
    """
    rng = random.Random(16)
    rows = make_toxic_corpus(["idiot", "garbage", "scum", "wet blanket"])
    benign_terms = ["garbage collector", "trash", "wet", "blanket", *[""] * 12]
    suffixes = [
        rng.choice(benign_terms) if n % 7 else "snarfel" * (n > 600) for n, _ in rows
    ]
    return [
        (n, f"{text} x{digits_to_letters(n)} {suffixes[n]} y{digits_to_letters(n)}")
        for n, text in rows
    ]


def digits_to_letters(number: int) -> str:
    return "".join(string.ascii_lowercase[int(digit)] for digit in str(number))


@pytest.fixture(scope="module")
def mixed_model(spark, mixed_rows) -> ToxicityModel:
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(500)], LABELS_SCHEMA
    )
    return train_toxicity_model(
        corpus(spark, mixed_rows), labels_df, LabelingFunctions(exceptions=())
    )


@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("I will kill you", True),
        ("go kill yourself, nobody likes you", True),
        ("what a dimwit", True),
        ("you are garbage", True),
        ("The garbage collector frees memory", False),
        ("The garbage collector is garbage", True),
        ("Move the file to the trash", False),
        ("such a wet blanket", True),
        ("the blanket is wet", False),
        ("snarfel", True),
    ],
)
def test_classifier_handles_patterns_bigrams_benign_uses_and_unlabeled_insults(
    mixed_model, text, is_toxic
):
    assert (mixed_model.score(pa.array([text]))[0] > 0.5) == is_toxic


def test_posteriors_and_scores_match_python_reference(spark, mixed_rows, mixed_model):
    lfs = mixed_model.voters
    label_model = mixed_model.label_model
    expected = []
    for doc_id, text in [*mixed_rows, (-1, "Shut up, IDIOTS; sh!t")]:
        words = re.findall(r"[^\W\d_]+", text.lower())
        bigrams = ["", *map(" ".join, zip(words, words[1:])), ""]
        words = [
            word
            for index, word in enumerate(words)
            if not {*bigrams[index : index + 2]} & {*lfs.exceptions}
        ]
        terms = {
            *words,
            *bigrams,
            *(f"{word[:n]}*" for word in words for n in range(4, min(len(word), 8))),
        }
        votes = [int(bool(terms & set(lexicon))) for lexicon in lfs.lexicons.values()]
        votes += [
            int(bool(re.search(pattern, text))) for pattern in lfs.patterns.values()
        ]

        joint = [1 - label_model.prior, label_model.prior]
        for label in (0, 1):
            for lf_index, parent in enumerate(label_model.parents):
                rate = label_model.firing[
                    lf_index, label, votes[parent] if parent >= 0 else 0
                ]
                joint[label] *= rate if votes[lf_index] else 1 - rate
        assert label_model.posterior(lfs.vote(pa.array([text])))[0] == pytest.approx(
            joint[1] / sum(joint)
        )

        features = votes + [term in terms for term in mixed_model.terms]
        score = 1 / (
            1 + math.exp(-mixed_model.bias - sum(mixed_model.weights * features))
        )
        assert score == pytest.approx(joint[1] / sum(joint), abs=0.1)
        expected.append((doc_id, text, score))
    scored_df = score_toxicity(
        corpus(spark, [row[:2] for row in expected]), mixed_model
    )
    assert_rows_equal(scored_df.select("doc_id", "text", "score"), expected)


def test_score_exactly_at_threshold_is_toxic(spark, mixed_model):
    scored_df = score_toxicity(
        corpus(spark, [(1, "calm")]), replace(mixed_model, bias=0.0)
    )
    assert collect_tuples(scored_df.select("score", "predicted")) == [(0.5, 1)]


def test_term_mining_works_without_broadcast_and_enforces_size_limit(
    spark, monkeypatch
):
    rows = [
        (doc_id, text, float(doc_id % 7 == 0))
        for doc_id, text in make_toxic_corpus(["grob", "wet blanket"])
    ]
    examples_df = create_df(
        spark,
        [*rows, *((-n, "blanket wet", 0.0) for n in range(1, 99))],
        EXAMPLES_SCHEMA,
    )
    monkeypatch.setattr(lexicons, "MAX_BROADCAST_TERMS", 0)
    with workspace(spark, "test") as stage:
        assert lexicons.mine_terms(
            examples_df, LabelingFunctions(), lexicons.EvidenceThresholds(6), stage
        ) == ["grob", "wet blanket"]
        monkeypatch.setattr(lexicons, "MAX_TERM_BYTES", 10)
        with pytest.raises(ValueError, match="more support"):
            lexicons.mine_terms(
                examples_df, LabelingFunctions(), lexicons.EvidenceThresholds(6), stage
            )


def test_handles_empty_corpus(spark):
    model = train_toxicity_model(
        corpus(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert_rows_equal(score_toxicity(corpus(spark, []), model), [])
    assert_rows_equal(
        score_toxicity(corpus(spark, [(None, None)]), model).select(
            "doc_id", "predicted"
        ),
        [(None, 0)],
    )


def test_held_out_f1_score(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).toArrow().to_pandas()
    holdout = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert (
        2
        * (holdout["predicted"] & holdout["toxic"]).sum()
        / (holdout["predicted"] + holdout["toxic"]).sum()
        > 0.93
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, sample_dir).toArrow()
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    labels["toxic"] ^= labels["doc_id"].isin(
        scores.filter(scores["held_out"])["doc_id"].to_numpy()
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet")
    documents.assign(lang="xx", source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)), collect_tuples(scores)
    )
