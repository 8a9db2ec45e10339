"""Approximate distinct counts over any date range, using HyperLogLog sketches stored per group and day."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.plans.delta import WINDOW_DAYS, get_window_dates
from airledger.plans.resolve import resolve_dates
from airledger.schemas import FIXTURE_KEY, DayAndGroup
from airledger.sources.inputs import InputTables, get_group_names, scrape_days
from airledger.sources.store import Store, TableSpec

_DISTINCT_COUNT_KEYS = {
    "broadcasts": (*FIXTURE_KEY, "channel"),
    "fixtures": FIXTURE_KEY,
    "channels": ("channel",),
}

# HyperLogLog sketches of at most 16 kB, with a standard error under 1%.
_HLL_LG_CONFIG_K = 14

DAILY_SUMMARIES = TableSpec(
    "daily_summaries",
    "snapshot_date date, grp string, snapshot_rows bigint, broadcasts binary, fixtures binary, channels binary",
    ("snapshot_date", "grp"),
)


def write_daily_summaries(
    store: Store, snapshots: DataFrame, partitions: Sequence[DayAndGroup]
) -> None:
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key), _HLL_LG_CONFIG_K).alias(name)
        for name, key in _DISTINCT_COUNT_KEYS.items()
    ]
    summaries = snapshots.groupBy("snapshot_date", "grp").agg(
        F.count("*").alias("snapshot_rows"), *sketches
    )
    store[DAILY_SUMMARIES].replace(summaries, partitions)


def _build_estimate_columns() -> list[Column]:
    distinct_counts = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_KEYS
    )
    return [F.sum("snapshot_rows").alias("window_rows"), *distinct_counts]


def estimate_range_counts(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Count rows and estimate distinct broadcasts, fixtures and channels per group over an inclusive date range."""
    summaries = (
        store[DAILY_SUMMARIES]
        .read()
        .filter(F.col("snapshot_date").between(start_date, end_date))
    )
    return summaries.groupBy("grp").agg(*_build_estimate_columns())


def estimate_window_counts(
    store: Store, run_dates: Sequence[date], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return row counts and approximate distinct counts per group for the window ending on each run date."""
    return (
        store[DAILY_SUMMARIES]
        .read()
        .filter(F.col("snapshot_date").isin(get_window_dates(run_dates, window_days)))
        .withColumn(
            "run_date",
            F.expr(
                f"explode(sequence(snapshot_date, snapshot_date + {window_days - 1}))"
            ),
        )
        .filter(F.col("run_date").isin(list(run_dates)))
        .groupBy("run_date", "grp")
        .agg(*_build_estimate_columns())
    )


def approx_window_broadcasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Estimate distinct broadcasts, fixtures and channels per group in every three-day window."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    days = scrape_days(inputs["raw_listings"])
    aliases = inputs.aliases()
    write_daily_summaries(
        store,
        resolve_dates(inputs.listings(), aliases, year),
        list(product(days, get_group_names(aliases))),
    )
    return estimate_window_counts(store, days)
