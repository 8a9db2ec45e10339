"""Predict which broadcasts will be missing from the next day's guide, so that high-risk links can be deferred.

Some channels routinely drop and relist broadcasts, whereas scrape outages occur at random. The model therefore
estimates each channel's withdrawal rate both with and without outage days.
"""

import logging
from datetime import date, timedelta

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
from airledger.operators.joins import join_on
from airledger.plans.resolve import resolve_dates
from airledger.schemas import BROADCAST_KEY
from airledger.sources.inputs import InputTables, get_latest_snapshot_date
from airledger.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = (
    "channel_odds",
    "ordinary_odds",
    "comp_odds",
    "log_days_ahead",
    "log_days_listed",
    "has_flickered",
)

# Assume a scrape outage when a channel loses more than this fraction of its broadcasts overnight.
_OUTAGE_SHARE = 0.6


def score_broadcasts(snapshots: DataFrame, day: date) -> DataFrame:
    """Return the upcoming broadcasts listed on ``day`` with a risk ``score`` and a next-day ``withdrawn`` flag.

    Features use only data up to and including ``day``, and the model is trained on earlier days.
    """
    as_of = F.col("snapshot_date")
    history_window = Window.partitionBy(*reversed(BROADCAST_KEY)).orderBy(as_of)
    days_listed = F.row_number().over(history_window)
    examples = snapshots.withColumns(
        {
            "withdrawn": ~F.lead(as_of).over(history_window).eqNullSafe(as_of + 1),
            "log_days_ahead": F.log(F.datediff("air_date", as_of)),
            "log_days_listed": F.log(days_listed),
            "has_flickered": (
                F.datediff(as_of, F.min(as_of).over(history_window)) >= days_listed
            ).cast("int"),
        }
    ).filter((F.col("air_date") > as_of) & (as_of <= day))
    # Only output rows need the fixture columns, so null them on the other rows to reduce the data being joined.
    fixture_cols = {
        name: F.when(as_of == day, F.col(name))
        for name in ("grp", "air_date", "home", "away")
    }
    examples = materialize(
        examples.withColumns(
            {**fixture_cols, "label": F.when(as_of < day, F.col("withdrawn"))}
        )
    )

    prior = base_rate(examples)
    scrape_keys = ["channel", "snapshot_date"]
    withdrawal_rates = examples.groupBy(*scrape_keys).agg(
        F.expr("avg(int(label)) AS lost")
    )
    non_outage = join_on(examples, withdrawal_rates, scrape_keys).withColumn(
        "label", F.expr(f"IF(lost <= {_OUTAGE_SHARE}, label, NULL)")
    )
    df = with_log_odds(
        examples,
        out_of_fold_log_odds(examples, ["channel"], "snapshot_date", prior),
        "channel_odds",
    )
    df = with_log_odds(
        df,
        out_of_fold_log_odds(non_outage, ["channel"], "snapshot_date", prior),
        "ordinary_odds",
    )
    df = materialize(
        with_log_odds(
            df,
            out_of_fold_log_odds(non_outage, ["comp"], "snapshot_date", prior),
            "comp_odds",
        )
    )
    return df.filter(as_of == day).select(
        *BROADCAST_KEY, "withdrawn", fit_logistic_score(df, _FEATURES).alias("score")
    )


def predict_withdrawals(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each broadcast's withdrawal probability and actual outcome for the day before the latest snapshot."""
    inputs = InputTables(spark, data_dir)
    day = get_latest_snapshot_date(inputs["raw_listings"]) - timedelta(1)
    scored = score_broadcasts(
        resolve_dates(inputs.listings(), inputs.aliases(), year), day
    )
    log.info(
        "Withdrawals: area under the ROC curve %s", area_under_roc(scored, "withdrawn")
    )
    return scored
