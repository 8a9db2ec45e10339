"""Predict which upcoming fixtures the lookup will find, so that requests likely to miss can be deferred.

The fixture database covers some competitions and teams better than others. When aliases fan a listing out
into several fixtures, at most one is correct, and a pairing that was listed earlier is probably a replay.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.models.scoring import (
    area_under_roc,
    base_rate,
    fit_logistic_score,
    out_of_fold_log_odds,
    with_log_odds,
)
from airledger.operators.lookups import get_found_keys, look_up
from airledger.plans.resolve import resolve
from airledger.schemas import FIXTURE_KEY
from airledger.sources.inputs import InputTables, get_latest_snapshot_date
from airledger.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = ("comp_odds", "home_odds", "away_odds", "certainty", "is_repeat", "no_comp")


def score_fixtures(
    snapshots: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """Return fixtures from ``today`` on with their ``found`` flag and a ``score`` trained only on earlier fixtures."""
    upcoming = (
        snapshots.filter("air_date >= snapshot_date")
        .select("seq", *FIXTURE_KEY)
        .distinct()
    )
    candidate_counts = upcoming.groupBy("seq").agg(F.count("*").alias("readings"))
    prev_air_date = F.lag("air_date").over(
        Window.partitionBy("home", "away", "comp").orderBy("air_date")
    )
    fixtures = (
        upcoming.join(candidate_counts, "seq")
        .groupBy(*FIXTURE_KEY)
        .agg((1 / F.min("readings")).alias("certainty"))
        .withColumns(
            {
                "is_repeat": prev_air_date.isNotNull().cast("int"),
                "no_comp": F.isnull("comp").cast("int"),
            }
        )
        .transform(look_up, get_found_keys(responses), "left")
        .fillna({"found": False})
    )
    fixtures = materialize(
        fixtures.withColumn(
            "label", F.when(F.col("air_date") < today, F.col("found"))
        ).drop("lookup_key")
    )

    hit_rate = base_rate(fixtures)
    team_odds = out_of_fold_log_odds(
        fixtures.withColumn("team", F.explode(F.array("home", "away"))),
        ["team"],
        "air_date",
        hit_rate,
    )
    features = with_log_odds(
        fixtures,
        out_of_fold_log_odds(fixtures, ["comp"], "air_date", hit_rate),
        "comp_odds",
    )
    for side in ("home", "away"):
        features = with_log_odds(
            features, team_odds.withColumnRenamed("team", side), f"{side}_odds"
        )
    features = materialize(features)
    score = fit_logistic_score(features, _FEATURES)
    return features.filter("label IS NULL").select(
        "comp", "air_date", "home", "away", "found", score.alias("score")
    )


def predict_lookup_hits(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the predicted probability of a lookup hit for each upcoming fixture, alongside the actual outcome."""
    inputs = InputTables(spark, data_dir)
    snapshots = resolve(inputs.listings(), inputs.aliases(), year)
    scored = score_fixtures(
        snapshots,
        inputs["lookup_responses"],
        get_latest_snapshot_date(inputs["raw_listings"]),
    )
    log.info(
        "Lookup hits: area under the ROC curve %s", area_under_roc(scored, "found")
    )
    return scored
