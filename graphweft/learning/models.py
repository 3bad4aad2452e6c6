"""Model training and evaluation on a DataFrame whose ``split`` column marks train and test rows.

The models are linear. Their optimum is unique, so it does not depend on partitioning, and
predictions are plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    pmod,
    when,
)

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"

_NUM_FOLDS = 5
_SCORE_BINS = 100_000


def assign_fold(id_column: str) -> Column:
    """Assign each id deterministically to one of five folds."""
    return pmod(id_column, lit(_NUM_FOLDS))


def assign_split(label: Column, is_held_out: Column) -> Column:
    """Return ``unknown`` for unlabelled rows, ``test`` for held-out rows and ``train`` otherwise."""
    return (
        when(label.isNull(), UNKNOWN)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def fit_logistic_regression(
    df: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit logistic regression on the train rows and return the probability that ``label`` is true.

    ``label`` is a Boolean column. Returns a constant 0.5 unless the train rows have both classes.
    """
    train_df = _prepare_training_data(df, label, features)
    num_rows, num_positives = train_df.agg(count("*"), F.sum("label")).first()
    if not num_positives or num_positives == num_rows:
        return lit(0.5)
    model = LogisticRegression(maxIter=30, tol=1e-4, regParam=1 / num_rows).fit(
        train_df
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_ridge_regression(
    df: DataFrame, label: str, features: Sequence[Column], default: float
) -> Column:
    """Predict ``label`` by ridge regression on the train rows, or ``default`` if there are none."""
    train_df = _prepare_training_data(df, label, features)
    num_rows, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lit(float(default if min_label is None else min_label))
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=10 / num_rows).fit(train_df),
        features,
    )


def evaluate_roc_auc(scored_df: DataFrame, label: str) -> dict[str, float | None]:
    """Return the ROC AUC of ``score`` and the class counts for the test rows.

    Scores are first aggregated into a fixed number of bins to avoid a large sort.
    """
    test_df = scored_df.where(col("split") == TEST)
    bins = test_df.groupBy(floor(col("score") * _SCORE_BINS).alias("bin")).agg(
        count_if(label).alias("positives"), count_if(~col(label)).alias("negatives")
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - col("negatives") / 2
    )
    totals = bins.withColumn("wins", col("positives") * negatives_below).agg(
        F.sum("positives"), F.sum("negatives"), F.sum("wins")
    )
    positives, negatives, u_statistic = (total or 0 for total in totals.first())
    auc = u_statistic / (positives * negatives) if positives and negatives else None
    return {"test_positives": positives, "test_negatives": negatives, "test_auc": auc}


def _prepare_training_data(
    df: DataFrame, label: str, features: Sequence[Column]
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    train_df = df.where(col("split") == TRAIN)
    return train_df.select(
        col(label).cast("double").alias("label"), vector.alias("features")
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        float(weight) * x.cast("double")
        for weight, x in zip(model.coefficients, features)
    )
    return sum(terms, lit(float(model.intercept)))
