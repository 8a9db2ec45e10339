"""Compacted snapshot history: the latest state of each broadcast and the validity intervals of its listings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.plans.resolve import resolve
from airledger.schemas import BROADCAST_KEY, BROADCAST_SCHEMA
from airledger.sources.inputs import (
    InputTables,
    collect_distinct_values,
    get_latest_snapshot_date,
    scrape_days,
)
from airledger.sources.scratch import materialize
from airledger.sources.store import Store, TableSpec

# Storing the snapshot dates rather than their count keeps merges idempotent. Each write is
# labelled with the latest date merged so far.
SCHEDULE = TableSpec(
    "schedule",
    f"air_week date, {BROADCAST_SCHEMA}, time_text string, sport string, seen_on array<date>, state string",
    ("air_week",),
)
LISTING_SPANS = TableSpec(
    "listing_spans",
    f"as_of date, {BROADCAST_SCHEMA}, span_no int, time_text string, valid_from date, valid_to date, is_open boolean",
    ("as_of",),
)


def merge_into_schedule(
    store: Store, snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> None:
    """Upsert the snapshots for the given dates into the schedule table. Idempotent and order-independent.

    A broadcast is ``listed`` if it is in the latest merged snapshot, ``dropped`` if it was last seen before its air
    date, and ``aired`` otherwise. Only week partitions with incoming rows or a listed broadcast are rewritten.
    """
    if not snapshot_dates:
        return
    table = store[SCHEDULE]
    latest_date = max(
        [
            *snapshot_dates,
            *(
                date.fromisoformat(partition.label)
                for partition in table.partitions().values()
            ),
        ]
    )
    updates = snapshots.filter(
        F.col("snapshot_date").isin(list(snapshot_dates))
    ).selectExpr(
        "trunc(air_date, 'week') AS air_week",
        *BROADCAST_KEY,
        "time_text",
        "sport",
        "array(snapshot_date) AS seen_on",
    )
    affected_rows = updates.unionByName(
        table.read().filter("state = 'listed'").drop("state")
    )
    # Always include the week of the latest date, so that the label is recorded even if no rows change.
    weeks = {
        *collect_distinct_values(affected_rows, "air_week"),
        latest_date - timedelta(latest_date.weekday()),
    }
    state_sql = f"CASE WHEN last.day = DATE'{latest_date}' THEN 'listed' WHEN last.day < air_date THEN 'dropped' ELSE 'aired' END"
    merged = (
        updates.unionByName(table.read(weeks).drop("state"))
        .groupBy(*reversed(BROADCAST_KEY), "air_week")
        .agg(
            F.expr("max(struct(array_max(seen_on) AS day, time_text, sport)) AS last"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(seen_on)))) AS seen_on"
            ),
        )
        .selectExpr(
            "air_week",
            *BROADCAST_KEY,
            "last.time_text",
            "last.sport",
            "seen_on",
            f"{state_sql} AS state",
        )
    )
    table.replace(merged, weeks, label=latest_date.isoformat())


def read_schedule(store: Store) -> DataFrame:
    return (
        store[SCHEDULE]
        .read()
        .selectExpr(
            *BROADCAST_KEY,
            "time_text",
            "sport",
            "array_min(seen_on) AS first_seen",
            "array_max(seen_on) AS last_seen",
            "bigint(size(seen_on)) AS days_seen",
            "state",
        )
    )


def listing_spans(snapshots: DataFrame, latest_date: date) -> DataFrame:
    """Return one row per span of consecutive days on which a broadcast was listed with the same ``time_text``."""
    window = Window.partitionBy(*reversed(BROADCAST_KEY)).orderBy("snapshot_date")
    time_text = F.col("time_text")
    day = F.col("snapshot_date")
    continues_span = (F.lag(day).over(window) == day - 1) & (
        F.lag(time_text).over(window) == time_text
    )
    return (
        snapshots.withColumn("starts_span", F.when(continues_span, 0).otherwise(1))
        .withColumn("span_no", F.sum("starts_span").over(window).cast("int"))
        .groupBy(*BROADCAST_KEY, "span_no", "time_text")
        .agg(F.min(day).alias("valid_from"), F.max(day).alias("valid_to"))
        .withColumn("is_open", F.col("valid_to") == latest_date)
    )


def store_listing_spans(store: Store, snapshots: DataFrame, as_of: date) -> DataFrame:
    """Write and return the listing spans as of the given date."""
    spans = listing_spans(snapshots.filter(F.col("snapshot_date") <= as_of), as_of)
    store[LISTING_SPANS].replace(spans.withColumn("as_of", F.lit(as_of)), [as_of])
    return store[LISTING_SPANS].read([as_of]).drop("as_of")


def upsert_broadcast_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Build the schedule table from the earlier snapshots, upsert the latest snapshot, and return the result."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    snapshot_dates = scrape_days(inputs["raw_listings"])
    snapshots = materialize(resolve(inputs.listings(), inputs.aliases(), year))
    merge_into_schedule(store, snapshots, snapshot_dates[:-1])
    merge_into_schedule(store, snapshots, snapshot_dates[-1:])
    return read_schedule(store)


def broadcast_listing_spans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Compact all daily snapshots into validity intervals per broadcast and start time, and store them."""
    inputs = InputTables(spark, data_dir)
    snapshots = resolve(inputs.listings(), inputs.aliases(), year)
    return store_listing_spans(
        Store(spark, output_dir),
        snapshots,
        get_latest_snapshot_date(inputs["raw_listings"]),
    )
