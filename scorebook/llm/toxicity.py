"""Weakly supervised toxicity scoring: labelling functions (voters), a generative label model and a linear classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    size,
    udf,
    when,
)

from scorebook.llm.blocks import (
    SMALL_BLOCK_BYTES,
    block_slices,
    map_blocks,
    configure_workers,
)
from scorebook.llm.corpus import (
    get_valid_labels,
    select_texts,
    sample_training_rows,
    clean_text,
)
from scorebook.llm.label_model import LabelModel, fit_label_model, sigmoid
from scorebook.llm.lexicons import EvidenceThresholds, mine_terms, refine_voters
from scorebook.llm.voters import LabelingFunctions
from scorebook.llm.workspace import Stage, workspace
from scorebook.operators.groups import aggregate, skew_aware_join

THRESHOLD = 0.5
# The label model is fitted on distinct vote patterns, so this caps their number at 2**MAX_VOTERS.
MAX_VOTERS = 20
# L2 penalty relative to the summed loss, so that a single example can determine a weight.
PENALTY = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training the toxicity model.

    At most `max_labelled` hand-labelled documents are used, and the classifier is fitted on at most
    `max_examples` documents. Duplicate texts count as one example. A mined term must meet the
    `from_labels` thresholds in the first sample or `from_posteriors` in the second. The label model is
    fitted on the votes for all documents. Labelled documents get `labelled_share` of the total weight,
    which aligns the latent label with the hand labels. Without labels, that share goes to a prior that
    the voters are accurate.
    """

    max_labelled: int = 25_000
    max_examples: int = 40_000
    mined_lexicons: int = 4
    from_labels: EvidenceThresholds = EvidenceThresholds(min_support=3)
    from_posteriors: EvidenceThresholds = EvidenceThresholds(min_support=6)
    labelled_share: float = 0.8
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression classifier and the label model that produced its training labels.

    `weights` has one entry per `voters` feature, followed by one per term in `further_terms`.
    """

    voters: LabelingFunctions
    further_terms: Sequence[str]
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    @property
    def terms(self) -> list[str]:
        return [*self.voters.terms, *self.further_terms]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = self.voters.signs_in(texts, self.further_terms)
        return sigmoid(
            self.bias
            + np.bincount(features.owners, self.weights[features.values], len(texts))
        )

    def score_column(self) -> Column:
        """Return a column that scores the full `text`. Null or empty text is scored as having no active features."""
        configure_workers(SparkSession.active())

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            blocks = block_slices(texts, SMALL_BLOCK_BYTES)
            return pa.array(
                np.concatenate([self.score(texts[block]) for block in blocks])
            )

        return toxicity(clean_text())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: LabelingFunctions = LabelingFunctions(),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity classifier on the corpus and the hand labels in `labels.toxic`, if there are any.

    Labelled documents are used to refine the seed lexicons and mine new ones for abuse that they miss.
    All voters are then applied to every document, and the label model combines their votes. The classifier
    is trained on the resulting posteriors, with lexicon and pattern matches, words, stems and bigrams as features.

    Null labels, conflicting labels and labels without a matching document are ignored. Rows with a null id
    contribute votes but are never training examples. Null text is treated as empty, long texts are not
    truncated, and other columns are ignored. With empty input, the model relies on the given voters alone.
    """
    if len(voters.names) + config.mined_lexicons >= MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters are supported, and one of them is for ambiguous terms"
        )
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "toxicity") as stage:
        valid_labels = get_valid_labels(labels, "toxic").join(
            texts, "doc_id", "left_semi"
        )
        sampled_labels = stage(
            sample_training_rows(stage(valid_labels), config.max_labelled, config.seed)
        )
        labelled = _build_labelled_examples(texts, sampled_labels, stage)
        voters = refine_voters(labelled, voters, config.from_labels, stage)
        mined_terms = mine_terms(labelled, voters, config.from_labels, stage)
        n_lexicons = config.mined_lexicons
        voters = voters.with_lexicons(
            {f"mined_{i}": mined_terms[i::n_lexicons] for i in range(n_lexicons)}
        )

        votes = stage(
            map_blocks(
                texts,
                partial(_compute_votes, voters),
                "doc_id bigint, votes bigint",
                SMALL_BLOCK_BYTES,
            )
        )
        # Both samples are bounded in size, so they are safe to broadcast.
        votes = votes.join(broadcast(sampled_labels), "doc_id", "left")
        label_model, posteriors = _fit_to_votes(votes, len(voters.names), config)
        sample = sample_training_rows(
            votes.where("doc_id IS NOT NULL"), config.max_examples, config.seed + 1
        )
        sample = skew_aware_join(sample, posteriors, ["votes"])
        examples = _build_labelled_examples(
            texts,
            aggregate(sample, ["doc_id"], label=avg(coalesce("label", "posterior"))),
            stage,
        )

        further_terms = mine_terms(examples, voters, config.from_posteriors, stage)
        training_set = _build_training_set(examples, voters, further_terms, label_model)
        weights, bias = _fit_logistic(
            stage(training_set),
            len(voters.names) + len(voters.terms) + len(further_terms),
        )
        return ToxicityModel(voters, further_terms, weights, bias, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` and `predicted` columns of `docs`. Scores of 0.5 or higher are classified as toxic.

    Each score depends only on the row's full text, so duplicate rows and null ids need no special
    handling. Null or empty text gets the minimum score, and empty input gives empty output.
    """
    scored = docs.withColumn("score", model.score_column())
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _build_labelled_examples(
    texts: DataFrame, labels: DataFrame, stage: Stage
) -> DataFrame:
    """Deduplicate labelled texts into (text, doc_id, label) rows, using the smallest id and mean label per text."""
    labelled = aggregate(
        texts.join(broadcast(labels), "doc_id"), ["doc_id", "label"], text=F.max("text")
    )
    return stage(
        aggregate(
            labelled, ["text"], doc_id=F.min("doc_id"), label=F.round(avg("label"), 9)
        )
    )


def _fit_to_votes(
    votes: DataFrame, n_voters: int, config: TrainingConfig
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all votes and return it with the `posterior` for each distinct vote pattern."""
    patterns = votes.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    bitmasks, labels, counts = (
        patterns[name].to_numpy() for name in ("votes", "label", "count")
    )
    vote_matrix = (bitmasks[:, None] >> np.arange(n_voters)) & 1
    has_label = ~np.isnan(labels)
    weights = counts.astype(float)
    if has_label.any() and not has_label.all():
        weights[~has_label] *= (
            counts[has_label].sum()
            / counts[~has_label].sum()
            * (1 / config.labelled_share - 1)
        )
    model = fit_label_model(
        vote_matrix,
        weights,
        labels.astype(float),
        0 if has_label.any() else config.labelled_share,
    )
    unique_idx = np.unique(bitmasks, return_index=True)[1]
    posteriors = pa.table(
        {
            "votes": bitmasks[unique_idx],
            "posterior": model.posterior(vote_matrix[unique_idx]),
        }
    )
    return model, votes.sparkSession.createDataFrame(posteriors)


def _build_training_set(
    examples: DataFrame,
    voters: LabelingFunctions,
    further_terms: Sequence[str],
    model: LabelModel,
) -> DataFrame:
    """Return (signs, label, weight): one toxic and one non-toxic row per distinct feature set, weighted by posterior.

    Examples that contain `further_terms` are also added without their voter features, which would otherwise
    fully explain the label. One synthetic example per voter has only that voter's vote, so voters that
    fire on no real example keep their posterior.
    """
    featurize = partial(_extract_features, voters, further_terms)
    features = map_blocks(
        examples, featurize, "signs array<int>, label double", SMALL_BLOCK_BYTES
    )
    term_features = expr(
        f"filter(signs, sign -> sign >= {len(voters.names) + len(voters.terms)})"
    )
    terms_only = when(size(term_features).between(1, size("signs") - 1), term_features)
    features = features.select(
        explode(array_compact(array("signs", terms_only))).alias("signs"), "label"
    )

    n_voters = len(voters.names)
    synthetic_rows = {
        "signs": [[], *([n] for n in range(n_voters))],
        "label": [0, *model.posterior(np.eye(n_voters))],
    }
    augmented = features.union(
        examples.sparkSession.createDataFrame(pa.table(synthetic_rows))
    )
    totals = aggregate(
        augmented, ["signs"], toxic=F.round(F.sum("label"), 6), count=count("*")
    )
    return totals.orderBy("signs").selectExpr(
        "signs", "stack(2, 1D, toxic, 0D, count - toxic) AS (label, weight)"
    )


def _fit_logistic(training_set: DataFrame, n_features: int) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and bias. Weights are non-negative so benign text cannot offset toxic content."""
    to_vector = udf(
        lambda indices: Vectors.sparse(n_features, indices, [1.0] * len(indices)),
        VectorUDT(),
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PENALTY / training_set.select(F.sum("weight")).first()[0],
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, n_features, np.zeros(n_features)),
        tol=1e-8,
    )
    model = estimator.fit(training_set.withColumn("features", to_vector("signs")))
    return model.coefficients.toArray(), model.intercept


def _compute_votes(voters: LabelingFunctions, block: pa.RecordBatch) -> dict:
    vote_matrix = voters.vote(block["text"])
    return {
        "doc_id": block["doc_id"],
        "votes": vote_matrix @ (1 << np.arange(vote_matrix.shape[1])),
    }


def _extract_features(
    voters: LabelingFunctions, further_terms: Sequence[str], block: pa.RecordBatch
) -> dict:
    return {
        "signs": voters.signs_in(block["text"], further_terms).to_arrow(),
        "label": block["label"],
    }
