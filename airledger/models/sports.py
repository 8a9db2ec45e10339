"""Impute a listing's missing sport from its competition, teams and channel.

The naive Bayes model is stored in DataFrames. Its vocabulary grows with the data, so it is joined, not broadcast.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.names import sides
from airledger.models.scoring import DECIMALS, compute_true_rate
from airledger.operators.joins import deal_out, join_on
from airledger.sources.inputs import InputTables, get_latest_snapshot_date
from airledger.sources.scratch import materialize

log = logging.getLogger(__name__)

_INPUT_COLUMNS = ("comp", "teams", "channel")

# A competition's first word still identifies it when a stage or sponsor is appended.
_FEATURES_EXPR = """
    explode(array_distinct(array_compact(array(
        concat('comp ', comp), concat('word ', substring_index(trim(comp), ' ', 1)), concat('channel ', channel),
        concat('team ', lower(trim(home_name))), concat('team ', lower(trim(away_name))))))) AS clue
"""


def _extract_features(df: DataFrame) -> DataFrame:
    return df.withColumns(sides(F.col("teams"))).selectExpr(*df.columns, _FEATURES_EXPR)


def predict_sports(labelled: DataFrame, listings: DataFrame) -> DataFrame:
    """Train on ``labelled`` and add the lowercase ``predicted`` sport and its ``confidence`` to ``listings``.

    A listing recurs every day until it airs, so inputs are deduplicated for both training and prediction.
    """
    train_df = materialize(
        labelled.filter("sport IS NOT NULL")
        .select(*_INPUT_COLUMNS, F.lower("sport").alias("label"))
        .distinct()
    )
    label_counts = train_df.groupBy("label").agg(F.count("*").alias("examples"))
    total, majority_class = label_counts.selectExpr(
        "sum(examples)", "max(struct(examples, label))"
    ).collect()[0]
    if not total:
        return listings.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    # With smoothing towards the prior, a feature multiplies a label's odds by 1 + count / prior. The factor is 1
    # for unseen feature-label pairs, so only observed pairs need a row.
    feature_weights = (
        _extract_features(train_df)
        .groupBy("clue", "label")
        .agg(F.count("*").alias("seen"))
        .transform(
            join_on,
            label_counts.select("label", (F.col("examples") / total).alias("prior")),
            ["label"],
        )
        .withColumn("lift", F.expr("CAST(log1p(seen / prior) AS decimal(12, 6))"))
    )
    # Repartition before aggregating: the join fans out each feature by label, but its tasks are sized for its input.
    predictions = (
        _extract_features(listings.select(*_INPUT_COLUMNS).distinct())
        .join(feature_weights, "clue")
        .transform(deal_out, *_INPUT_COLUMNS)
        .groupBy(*_INPUT_COLUMNS, "label")
        .agg(
            F.max("prior").alias("prior"),
            F.expr("max(prior) * exp(sum(lift)) AS weight"),
        )
        .groupBy(*_INPUT_COLUMNS)
        .agg(
            F.expr("max(struct(weight, label)).label AS predicted"),
            F.expr(
                f"round(max(weight) / (sum(weight) + 1 - sum(prior)), {DECIMALS}) AS confidence"
            ),
        )
    )
    fallback = {
        "predicted": majority_class.label,
        "confidence": round(majority_class.examples / total, DECIMALS),
    }
    return join_on(listings, predictions, _INPUT_COLUMNS, "left").fillna(fallback)


def classify_missing_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sport for listings that lack one and for the latest snapshot, which is held out for evaluation."""
    listings = InputTables(spark, data_dir)["raw_listings"]
    is_latest = F.col("snapshot_date") == get_latest_snapshot_date(listings)
    predictions = predict_sports(
        listings.filter(~is_latest), listings.filter(is_latest | F.isnull("sport"))
    )
    result = materialize(
        predictions.select(
            "seq", F.lower("sport").alias("sport"), "predicted", "confidence"
        )
    )
    log.info(
        "Sports: accuracy %s on %d listings of the latest day",
        *compute_true_rate(result, "predicted = sport"),
    )
    return result
