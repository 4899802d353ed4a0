"""Shared training utilities: a date-based train/holdout split and regression fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from scorebook.functions.dates import is_dated
from scorebook.warehouse.scratch import checkpoint_reliably

# Models are trained on matches before this date and applied to the rest (the holdout set).
TRAINING_CUTOFF = "2020-01-01"

# The ridge penalty is a constant plus a prior worth PRIOR_EXAMPLES examples, which decays as the training set grows.
RIDGE_PENALTY = 1e-3
PRIOR_EXAMPLES = 1


def split_by_date(matches: DataFrame, cutoff: str) -> DataFrame:
    """Drop undated matches and add `is_training`, which is true for matches before `cutoff`."""
    return matches.where(is_dated()).withColumn("is_training", col("date") < cutoff)


def predict_chance(
    examples: DataFrame, outcome: str, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on a boolean `outcome` and return the holdout examples with a `prediction`."""
    return _fit_and_predict(examples, outcome, features, "binomial", uninformed=0.5)


def predict_amount(
    examples: DataFrame, amount: str, features: Sequence[str]
) -> DataFrame:
    """Fit a linear regression on a numeric `amount` and return the holdout examples with a `prediction`."""
    return _fit_and_predict(examples, amount, features, "gaussian", uninformed=0.0)


def _fit_and_predict(
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    family: str,
    uninformed: float,
) -> DataFrame:
    """Fit a GLM by IRLS, which needs few passes, and score the holdout set. `label` and `features` are SQL."""
    feature_vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    examples = checkpoint_reliably(
        examples.withColumn("label", expr(f"double({label})"))
    ).withColumn("features", feature_vector)
    train_df = examples.where("is_training")
    holdout_df = examples.where("NOT is_training")

    label_stats = train_df.selectExpr(
        "count(*) AS examples",
        "avg(label) AS mean",
        "min(label) < max(label) AS varies",
    ).first()
    if not label_stats.varies:
        return holdout_df.withColumn(
            "prediction", lit(label_stats.mean if label_stats.examples else uninformed)
        )
    penalty = RIDGE_PENALTY + PRIOR_EXAMPLES / label_stats.examples
    regression = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-3)
    return regression.fit(train_df).transform(holdout_df)
