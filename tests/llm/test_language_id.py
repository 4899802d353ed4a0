"""Test SVM training against its objective function, and language identification on held-out texts.

The test languages are synthetic; only their language codes are real.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scorebook.llm import language_id, queries
from scorebook.llm.blocks import RaggedArray
from scorebook.llm.language_id import (
    NgramHasher,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from scorebook.llm.svm import SparseRows, fit_svm, vote
from tests.llm.support import corpus
from tests.support.compare import assert_rows_equal, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string"
_NORTHERN = "ska hol ven dag for lig en".split()
_SOUTHERN = "ra mi do que sa lo ta".split()
# Languages in the same family differ in only one of their eight syllables.
SYLLABLES = {
    "da": [*_NORTHERN, "øj"],
    "nb": [*_NORTHERN, "øy"],
    "sv": [*_NORTHERN, "ök"],
    "pt-BR": [*_SOUTHERN, "ção"],
    "es": [*_SOUTHERN, "ción"],
    "el": "κα λο μι ρε".split(),
}


def generate_sentence(rng: random.Random, lang: str, n_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_sentence(rng, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(80)
    ]
    rows += [
        (1, None, "da"),
        (2, "12 34", "xx"),
        (3, "no language", None),
        (None, "", "yy"),
        *[rows[0]] * 2000,
    ]
    return train_language_model(
        corpus(spark, rows, SCHEMA), training=TrainingConfig(max_examples=60)
    )


def test_svm_weights_minimise_objective():
    rng = np.random.default_rng(0)
    dense = rng.random((80, 12)) * (rng.random((80, 12)) < 0.5)
    labels = np.sign(dense @ rng.normal(size=12) + rng.normal(size=80) / 3) * (
        np.arange(80) < 70
    )
    rows = SparseRows(
        RaggedArray(np.nonzero(dense)[1], (dense > 0).sum(axis=1)), dense[dense > 0]
    )
    weights = fit_svm(rows, labels, 12, cost=2.0, tolerance=1e-9, max_epochs=5000)
    gradient = (
        weights
        - 2 * 2.0 * (labels * np.maximum(1 - labels * (dense @ weights), 0)) @ dense
    )
    assert gradient == pytest.approx(0, abs=1e-6)


def test_vote_breaks_ties_by_probability_then_class_order():
    winners, probabilities = vote(
        np.array([[1, -1, 1], [1, -3, 1], [0, 0, 0], [-9, 0.1, 9]]), 3
    )
    assert winners.tolist() == [0, 2, 0, 1]
    assert probabilities[[0, 2, 3]] == pytest.approx([1 / 3, 1 / 3, 1], abs=1e-3)


@pytest.mark.parametrize("chars_at_once", [1 << 20, 5])
def test_squared_features_match_relative_ngram_frequencies(monkeypatch, chars_at_once):
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", chars_at_once)
    text = "Ärger, ärger;\n12 Banana-λόγος!"
    words = f" {' '.join(re.findall(r'[^\W\d]+', text.lower()))} "
    counts = Counter(
        words[start : start + n]
        for n in range(1, 5)
        for start in range(len(words) - n + 1)
    )
    _, values = NgramHasher(bits=22).of(pa.array(["other", text]))[1]
    assert sorted(values**2) == pytest.approx(
        sorted(count / counts.total() for count in counts.values())
    )


def test_distinguishes_languages_within_a_family(spark, model):
    languages_by_family = {
        family: classifier.names for family, classifier in model.languages.items()
    }
    assert languages_by_family == {
        "el": ["el"],
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt-BR"],
    }
    assert [
        classifier.weights.shape[1]
        for classifier in (model.families, *model.languages.values())
    ] == [3, 0, 3, 1]
    rng = random.Random(2)
    languages = list(SYLLABLES) * 100
    texts = [generate_sentence(rng, lang) for lang in languages]
    predictions = (
        identify_languages(corpus(spark, enumerate(texts)), model)
        .toPandas()
        .sort_values("doc_id")
    )
    assert (predictions["lang_pred"] == languages).mean() > 0.98 and predictions[
        "score"
    ].between(0, 1).all()
    assert all(
        lang in languages_by_family[family]
        for lang, family in zip(languages, predictions["family"])
    )


def test_edge_case_rows_and_long_text_with_foreign_prefix(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_sentence(rng, 'el', 30_000)} {generate_sentence(rng, 'sv', 300_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 !́"),
        (4, long_text),
        (None, "ΚΑΛΟ"),
        (5, "ración"),
        (5, "ración"),
    ]
    predictions_df = identify_languages(corpus(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "sv"),
        (None, "el"),
        (5, "es"),
        (5, "es"),
    ]
    assert_rows_equal(predictions_df, [(*row, row[1] != "und") for row in expected])


def test_ambiguous_text_gets_lower_score(spark, model):
    texts = [
        "skahol ven dagfor ligen",
        "skaøy venøy øyfor ligøy",
        generate_sentence(random.Random(4), "nb", 60),
    ]
    predictions_df = identify_languages(corpus(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    ambiguous_score, short_score, long_score = (
        score for (score,) in collect_tuples(predictions_df.select("score"))
    )
    assert ambiguous_score < 0.7 < short_score < long_score


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", 0.0)), ([(1, "only text", "xx")], ("xx", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, verdict):
    model = train_language_model(corpus(spark, rows, SCHEMA))
    assert_rows_equal(identify_languages(corpus(spark, []), model), [])
    assert_rows_equal(
        identify_languages(corpus(spark, [(1, "words")]), model).select(
            "lang_pred", "score"
        ),
        [verdict],
    )


def test_rejects_model_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 1 << 20)
    with pytest.raises(ValueError, match="more than 8 machines"):
        train_language_model(
            corpus(spark, [(n, "text", f"x{n}") for n in range(5)], SCHEMA)
        )


def test_held_out_accuracy(spark, large_dir):
    result = (
        queries.language_id(spark, large_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{large_dir}/documents.parquet"))
    )
    held_out = result[result["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.99 and held_out[
        "score"
    ].mean() > 0.9


def test_predictions_ignore_held_out_labels_source_and_row_order(
    spark, sample_dir, tmp_path
):
    baseline = queries.language_id(spark, sample_dir).toArrow()
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet")
    documents.loc[
        documents["doc_id"].isin(
            baseline.filter(baseline["held_out"])["doc_id"].to_numpy()
        ),
        "lang",
    ] = "xx"
    documents.assign(source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert_rows_equal(
        queries.language_id(spark, str(tmp_path)), collect_tuples(baseline)
    )
