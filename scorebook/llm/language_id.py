"""Hierarchical language identification: predict the family, then the language within it.

Both levels use voting among one-vs-one linear support vector machines (SVMs) over hashed character
n-grams. An SVM for two closely related languages is trained only on their texts, so its weights focus
on what distinguishes them. At the second level, a text is scored only by its predicted family's SVMs.
"""

from __future__ import annotations

import itertools
import re
import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from scorebook.llm.blocks import RaggedArray, map_blocks
from scorebook.llm.corpus import select_texts, clean_text
from scorebook.llm.svm import SparseRows, fit_svm, fit_platt_scale, vote
from scorebook.llm.workspace import Stage, top_n_per_key, workspace
from scorebook.operators.groups import top_n_per_group

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language forms its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
    "bantu": ("rw", "sw", "xh", "zu"),
}
# The weights are broadcast to every executor, so larger models are rejected.
MAX_MODEL_BYTES = 256 << 20
# Every Nth example is held out from a preliminary fit to calibrate the SVM margins.
CALIBRATION_INTERVAL = 5

_LETTER_PATTERN = r"\p{L}"
_CHARS_AT_ONCE = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to `longest` from a text's lowercased words into 2 ** `bits` features."""

    longest: int = 4
    bits: int = 15

    def of(self, texts: pa.Array) -> SparseRows:
        """Return square roots of relative feature frequencies, so rows have unit L2 norm and no n-gram dominates."""
        counts = map(self._count, pc.utf8_lower(texts).to_pylist())
        rows = [
            (
                columns := np.flatnonzero(row > 0),
                np.sqrt(row[columns] / row[columns].sum()),
            )
            for row in counts
        ]
        columns, values = zip(*rows)
        lengths = np.fromiter(map(len, columns), np.int64)
        return SparseRows(
            RaggedArray(np.concatenate(columns), lengths),
            np.concatenate(values, dtype=np.float32),
        )

    def _count(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        in_word = _word_character_mask()[code_points]
        # Collapse each run of non-word characters into a single space.
        code_points = np.where(in_word, code_points, np.uint32(32))[
            in_word | np.append(True, in_word[:-1])
        ]
        chunk_counts = (
            self._count_from(code_points[start:])
            for start in range(0, len(code_points), _CHARS_AT_ONCE)
        )
        return sum(chunk_counts, next(chunk_counts))

    def _count_from(self, code_points: np.ndarray) -> np.ndarray:
        """Count the hashed n-grams that start within the first `_CHARS_AT_ONCE` characters."""
        hashes = [code_points[:_CHARS_AT_ONCE] * _HASH_MULTIPLIER]
        for length in range(1, self.longest):
            next_chars = code_points[length : _CHARS_AT_ONCE + length]
            hashes.append(
                (hashes[-1][: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
            )
        return np.bincount(
            np.concatenate(hashes) >> np.uint32(32 - self.bits),
            minlength=1 << self.bits,
        )


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training settings. Each class uses at most `max_examples` distinct texts, sampled by text hash.

    A family's sample is split evenly across its languages. A higher `cost` means weaker regularisation.
    """

    max_examples: int = 1000
    cost: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over `names`. Each class pair has a `weights` column giving the log-odds of its first class."""

    names: Sequence[str]
    weights: np.ndarray

    def decide(
        self, features: SparseRows, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        class_indices, probs = vote(features.times(self.weights, rows), len(self.names))
        return np.array(self.names, object)[class_indices], probs


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    ngrams: NgramHasher
    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, block: pa.RecordBatch) -> dict:
        (family, language), score = np.full(
            (2, len(block)), UNDETERMINED, object
        ), np.zeros(len(block))
        if self.languages:
            features = self.ngrams.of(block["text"])
            rows = np.flatnonzero(
                pc.match_substring_regex(block["text"], _LETTER_PATTERN)
            )
            family[rows], score[rows] = self.families.decide(features, rows)
            for name, classifier in self.languages.items():
                family_rows = rows[family[rows] == name]
                language[family_rows], probs = classifier.decide(features, family_rows)
                score[family_rows] *= probs
        return {
            "doc_id": block["doc_id"],
            "lang_pred": language,
            "score": score,
            "family": family,
        }


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    ngrams: NgramHasher = NgramHasher(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Tasks fit the SVMs in parallel and return only the weights.

    A tag such as pt-BR belongs to the family of pt. Rows with a null `lang` or no letters are skipped,
    and texts are deduplicated within each language. Long texts are not truncated and have the same
    weight as short ones. Other columns are ignored. Empty input produces a model with no languages.
    """
    with workspace(docs.sparkSession, "language-id") as stage:
        examples = _sample_examples(docs, ngrams, training, stage)
        hierarchy = _group_languages_by_family(
            examples, families, most_machines=MAX_MODEL_BYTES // (4 << ngrams.bits)
        )
        class_groups = [
            list(hierarchy.values()),
            *([[language] for language in members] for members in hierarchy.values()),
        ]
        class_pairs = [
            list(itertools.combinations(classes, 2)) for classes in class_groups
        ]
        weights = _fit_pairwise_svms(
            examples, list(itertools.chain(*class_pairs)), ngrams, training
        )
    family_weights, *language_weights = np.split(
        weights, np.cumsum([len(pairs) for pairs in class_pairs])
    )
    classifiers = {
        family: OneVsOneClassifier(members, coefs.T.copy())
        for (family, members), coefs in zip(hierarchy.items(), language_weights)
    }
    return LanguageModel(
        ngrams,
        OneVsOneClassifier(list(hierarchy), family_weights.T.copy()),
        classifiers,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, family) per row. The score is the joint probability of family and language.

    Null texts and texts with no letters get `und` with score 0, as does every text if the model has no
    languages. Ties are broken by probability, then by name order. Each row is classified independently
    on its full text, so duplicate rows and null ids get no special handling. Other columns are ignored.
    Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id bigint, lang_pred string, score double, family string"
    return map_blocks(
        select_texts(docs), lambda block: broadcast_model.value.predict(block), schema
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for Unicode letters and marks."""
    return np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ),
        bool,
    )


def _sample_examples(
    docs: DataFrame, ngrams: NgramHasher, training: TrainingConfig, stage: Stage
) -> DataFrame:
    """Sample texts per language and return their features and rank (`place`). Only sampled texts are shuffled."""
    texts = docs.select(
        col("lang").cast("string").alias("lang"), clean_text().alias("text")
    ).dropna()
    texts = texts.withColumn("lot", xxhash64("text", lit(training.seed)))
    hashes = (
        texts.where(col("text").rlike(_LETTER_PATTERN)).select("lang", "lot").distinct()
    )
    sampled_hashes = stage(
        top_n_per_key(hashes, "lang", ["lot"], training.max_examples, stage)
    )
    sampled_texts = texts.join(sampled_hashes, ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )
    schema = "lang string, place bigint, columns array<int>, amounts array<float>"
    return stage(map_blocks(sampled_texts, partial(_extract_features, ngrams), schema))


def _extract_features(ngrams: NgramHasher, block: pa.RecordBatch) -> dict:
    features = ngrams.of(block["text"])
    columns = features.columns.to_arrow()
    values = features.columns.to_arrow(features.amounts)
    return {
        "lang": block["lang"],
        "place": block["place"],
        "columns": columns,
        "amounts": values,
    }


def _group_languages_by_family(
    examples: DataFrame, families: Mapping[str, Sequence[str]], most_machines: int
) -> dict[str, list]:
    """Group the languages in `examples` by family, with both families and languages sorted."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    hierarchy: dict[str, list] = {}
    # Any hierarchy of n languages needs at least n - 1 SVMs, which bounds the rows to collect.
    for (language,) in sorted(
        examples.where("place = 1").select("lang").take(most_machines + 2)
    ):
        code = re.split("[-_]", language)[0].lower()
        hierarchy.setdefault(
            family_by_code.get(language) or family_by_code.get(code, code), []
        ).append(language)
    if (
        sum(n * (n - 1) // 2 for n in (len(hierarchy), *map(len, hierarchy.values())))
        > most_machines
    ):
        raise ValueError(
            f"these languages need more than {most_machines} machines; use fewer bits or larger families"
        )
    return dict(sorted(hierarchy.items()))


def _fit_pairwise_svms(
    examples: DataFrame,
    pairs: Sequence[tuple],
    ngrams: NgramHasher,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit a calibrated SVM for each pair of language lists and return one row of weights per pair."""
    n_features = 1 << ngrams.bits
    if not pairs:
        return np.zeros((0, n_features), np.float32)

    def fit_pair(rows: pa.Table) -> pa.Table:
        rows = (
            rows.sort_by([("place", "ascending"), ("sign", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        features = SparseRows(
            RaggedArray.from_arrow(rows["columns"]),
            rows["amounts"].flatten().to_numpy(),
        )
        labels = rows["sign"].to_numpy()
        is_holdout = rows["place"].to_numpy() % CALIBRATION_INTERVAL == 0
        calibration_weights, weights = (
            fit_svm(features, y, n_features, training.cost)
            for y in (labels * ~is_holdout, labels)
        )
        scale = fit_platt_scale(
            labels[is_holdout]
            * features.times(calibration_weights, np.flatnonzero(is_holdout))
        )
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [np.float32(scale * weights)]}
        )

    assignments = [
        {"machine": svm_id, "sign": sign, "lang": language}
        for svm_id, pair in enumerate(pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    training_rows = examples.join(
        examples.sparkSession.createDataFrame(pa.Table.from_pylist(assignments)), "lang"
    )
    training_rows = top_n_per_group(
        training_rows, ["machine", "sign"], ["place", "lang"], training.max_examples
    )
    grouped = training_rows.repartition(len(pairs), "machine").groupBy("machine")
    table = (
        grouped.applyInArrow(fit_pair, "machine bigint, weights array<float>")
        .toArrow()
        .sort_by("machine")
    )
    return np.stack(table["weights"].to_numpy())
