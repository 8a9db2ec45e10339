"""Shared model utilities: target encoding, logistic regression and evaluation metrics."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import join_on

# Round for reproducible scores: the low-order bits of a distributed sum depend on the summation order.
DECIMALS = 4

_REGULARIZATION = 0.001

# Smoothing strength: the number of pseudo-observations at the base rate added to each key's history.
_PRIOR_ROWS = 5


def out_of_fold_log_odds(
    df: DataFrame, keys: Sequence[str], fold_col: str, prior_rate: float
) -> DataFrame:
    """Compute the smoothed ``log_odds`` of ``label`` per key and fold, using the key's rows in all other folds.

    Null labels are ignored. Excluding a row's own fold prevents target leakage.
    """
    counts = df.groupBy(*keys, fold_col).agg(
        F.count("label").alias("seen"), F.count_if("label").alias("hits")
    )
    key_window = Window.partitionBy(*keys)
    total, positives = (
        F.sum(column).over(key_window) - F.col(column) for column in ("seen", "hits")
    )
    odds = (positives + _PRIOR_ROWS * prior_rate) / (
        total - positives + _PRIOR_ROWS * (1 - prior_rate)
    )
    return counts.select(*keys, fold_col, F.log(odds).alias("log_odds"))


def with_log_odds(df: DataFrame, log_odds: DataFrame, output_col: str) -> DataFrame:
    """Join the result of ``out_of_fold_log_odds`` onto ``df`` as the feature ``output_col``."""
    return join_on(
        df,
        log_odds.withColumnRenamed("log_odds", output_col),
        log_odds.columns[:-1],
        "left",
    )


def base_rate(df: DataFrame) -> float:
    """Return the positive label rate, Laplace-smoothed to stay strictly between 0 and 1."""
    return df.selectExpr("(count_if(label) + 1) / (count(label) + 2)").collect()[0][0]


def fit_logistic_score(
    df: DataFrame, features: Sequence[str], rising: bool = False
) -> Column:
    """Fit a logistic regression on rows with a ``label`` and return its probability as a column expression.

    With ``rising``, coefficients are non-negative, so increasing a feature never lowers the score.
    """
    train_df = df.filter("label IS NOT NULL").select(
        F.col("label").cast("double"),
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
    )
    if train_df.select("label").distinct().count() < 2:
        return F.lit(round(base_rate(df), DECIMALS))
    estimator = LogisticRegression(regParam=_REGULARIZATION, tol=1e-9)
    if rising:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0.0] * len(features))
        )
    model = estimator.fit(train_df)
    terms = [
        f"{weight:.{DECIMALS}f}D * {feature}"
        for weight, feature in zip(model.coefficients, features)
    ]
    return F.expr(
        f"round(1 / (1 + exp(-({model.intercept:.{DECIMALS}f}D + {' + '.join(terms)}))), {DECIMALS})"
    )


def area_under_roc(df: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of ``score``, counting ties as half, or None unless both classes are present."""
    # Scores are rounded, so this is a histogram of at most 10,001 rows.
    bins = (
        df.groupBy(F.round("score", DECIMALS))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
        .collect()
    )
    concordant_pairs = total_pos = total_neg = 0
    for _, positives, negatives in sorted(bins):
        concordant_pairs += positives * (total_neg + negatives / 2)
        total_pos = total_pos + positives
        total_neg = total_neg + negatives
    return (
        round(concordant_pairs / (total_pos * total_neg), DECIMALS)
        if total_pos and total_neg
        else None
    )


def compute_true_rate(df: DataFrame, condition: str) -> tuple[float | None, int]:
    """Return the fraction of non-null ``condition`` values that are true, and the non-null count."""
    return tuple(
        df.selectExpr(
            f"round(avg(int({condition})), {DECIMALS})", f"count({condition})"
        ).collect()[0]
    )
