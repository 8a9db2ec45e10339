"""Reports on schedule changes that the daily delta conflates, omits or misreports."""

from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR, parse_time_minutes, day_array
from airledger.operators.lookups import get_live_fixtures, look_up
from airledger.operators.projection import compute_once
from airledger.plans.delta import WINDOW_DAYS
from airledger.plans.publish import DEFAULT_RUN_TIME
from airledger.plans.resolve import candidates, resolve
from airledger.schemas import BROADCAST_KEY, SNAPSHOT_KEY
from airledger.sources.inputs import InputTables, scrape_days

# Identifies a fixture on a channel, regardless of air date.
_PAIRING_KEY = ("grp", "channel", "comp", "home", "away")


def detect_schedule_changes(
    snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Diff consecutive snapshots and return a ``change_kind`` per pairing. ``snapshot_dates`` must be sorted."""
    earlier_dates = day_array(snapshot_dates[:-1])
    later_dates = day_array(snapshot_dates[1:])
    day = F.col("snapshot_date")
    previous_day = F.try_element_at(F.map_from_arrays(later_dates, earlier_dates), day)
    next_day = F.try_element_at(F.map_from_arrays(earlier_dates, later_dates), day)

    # Compare each row with the next snapshot, and flag it as new if it is missing from the previous one.
    window = Window.partitionBy(*reversed(_PAIRING_KEY)).orderBy(day)
    slot = F.struct("air_date", "time_text")
    compared = snapshots.select(
        *_PAIRING_KEY,
        slot.alias("slot"),
        next_day.alias("next_day"),
        F.when(F.lead(day).over(window) == next_day, F.lead(slot).over(window)).alias(
            "next_slot"
        ),
        F.when(~F.lag(day).over(window).eqNullSafe(previous_day), day).alias("new_on"),
    )
    slot_diffs = (
        compared.selectExpr(
            *_PAIRING_KEY,
            "stack(2, new_on, NULL, slot, next_day, slot, next_slot) AS (snapshot_date, old, new)",
        )
        .filter("snapshot_date IS NOT NULL AND NOT old <=> new")
        .selectExpr(
            *SNAPSHOT_KEY,
            "old.air_date AS old_date",
            "new.air_date AS new_date",
            "old.time_text AS old_time",
            "new.time_text AS new_time",
        )
    )
    has_aired = F.expr("old_date < snapshot_date")
    change_kind = (
        F.when(F.isnull("old_date"), "new")
        .when(F.isnull("new_date"), F.when(has_aired, "aired").otherwise("withdrawn"))
        .when(
            F.expr("old_date != new_date"),
            F.when(has_aired, "next_airing").otherwise("date_changed"),
        )
        .when(
            parse_time_minutes(F.col("old_time"))
            != parse_time_minutes(F.col("new_time")),
            "time_changed",
        )
    )
    changes = compute_once(slot_diffs, change_kind=change_kind).filter(
        "change_kind IS NOT NULL"
    )
    return changes.select(
        *SNAPSHOT_KEY, "change_kind", "old_date", "new_date", "old_time", "new_time"
    )


def find_hidden_games(candidate_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Return candidates that match a live fixture but that snapshot deduplication drops for an earlier air date."""
    airings = candidate_rows.groupBy(*SNAPSHOT_KEY, "air_date").agg(
        F.min("seq").alias("seq")
    )
    earliest_date = F.min("air_date").over(Window.partitionBy(*reversed(SNAPSHOT_KEY)))
    dropped_airings = airings.withColumn("kept_date", earliest_date).filter(
        "air_date > kept_date"
    )
    fixture_counts = (
        get_live_fixtures(responses)
        .groupBy("lookup_key")
        .agg(F.count_distinct("fixture_id").alias("fixtures"))
    )
    return look_up(dropped_airings, fixture_counts).select(
        "grp", "snapshot_date", *BROADCAST_KEY[1:], "seq", "kept_date", "fixtures"
    )


def compute_late_arrival_effects(
    candidate_rows: DataFrame,
    run_dates: Sequence[date],
    run_time: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the ``missed`` and ``spurious`` broadcasts of each run caused by late-arriving listings.

    Each snapshot row feeds three runs, and later runs see more of its candidates. A single aggregation computes the
    earliest air date visible to each run and the earliest overall, so the listings are resolved only once.
    """
    first_run_sql = (
        f"date(landed_at - INTERVAL '{run_time:%H:%M:%S}' HOUR TO SECOND) + 1"
    )
    on_time_date_exprs = [
        f"min(air_date) FILTER (WHERE first_run <= snapshot_date + {age})"
        for age in range(WINDOW_DAYS)
    ]
    earliest_dates = (
        candidate_rows.withColumn("first_run", F.expr(first_run_sql))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.min("air_date").alias("complete"),
            F.expr(f"array({', '.join(on_time_date_exprs)}) AS timely_by_age"),
        )
    )
    # The dates from complete and on-time data usually match, in which case one row represents both.
    unpivot_sql = "stack(2, complete, true, timely <=> complete, nullif(timely, complete), false, true)"
    return (
        earliest_dates.selectExpr("*", "posexplode(timely_by_age) AS (age, timely)")
        .selectExpr(
            *_PAIRING_KEY,
            "snapshot_date + age AS run_date",
            f"{unpivot_sql} AS (air_date, is_complete, is_timely)",
        )
        .filter(
            F.expr("air_date >= run_date") & F.col("run_date").isin(list(run_dates))
        )
        .groupBy("run_date", *BROADCAST_KEY)
        .agg(
            F.expr("count_if(is_complete) = 1 AS in_complete"),
            F.expr("count_if(is_timely) = 1 AS in_timely"),
        )
        .filter("in_complete != in_timely")
        .selectExpr(
            "run_date",
            *BROADCAST_KEY,
            "IF(in_complete, 'missed', 'spurious') AS effect",
        )
    )


def classify_schedule_changes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Classify day-over-day changes as new, aired, withdrawn, next airing, date changed or time changed."""
    inputs = InputTables(spark, data_dir)
    return detect_schedule_changes(
        resolve(inputs.listings(), inputs.aliases(), year),
        scrape_days(inputs["raw_listings"]),
    )


def hidden_series_games(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report later games in a series that snapshot deduplication incorrectly drops as replays."""
    inputs = InputTables(spark, data_dir)
    return find_hidden_games(
        candidates(inputs.listings(), inputs.aliases(), year),
        inputs["lookup_responses"],
    )


def late_arrival_impact(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the broadcasts that each daily delta missed or wrongly emitted because of late-arriving listings."""
    inputs = InputTables(spark, data_dir)
    return compute_late_arrival_effects(
        candidates(inputs.listings(), inputs.aliases(), year),
        scrape_days(inputs["raw_listings"]),
    )
