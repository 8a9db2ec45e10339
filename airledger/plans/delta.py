"""Compute the delta: upcoming broadcasts that occur exactly once in a group's last three daily snapshots.

This is not an anti-join of today against history. A broadcast listed only yesterday is also in today's delta,
a change to the start time alone is ignored, and a missing snapshot is treated as empty.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import MissingSnapshotError
from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.operators.ranking import with_row_number
from airledger.plans.ingest import RawListingSource
from airledger.plans.resolve import (
    SNAPSHOTS,
    replace_snapshots,
    require_days,
    resolve,
    schedule_order,
)
from airledger.schemas import (
    BROADCAST_KEY,
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    DayAndGroup,
)
from airledger.session import run_concurrently
from airledger.sources.archive import parse_archived_broadcasts
from airledger.sources.inputs import InputTables, get_group_names, scrape_days
from airledger.sources.scratch import materialize, scratch_scope
from airledger.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

WINDOW_DAYS = 3

DELTA_COLUMNS = (
    "run_date",
    "grp",
    "row_no",
    "snapshot_date",
    "seq",
    *CANONICAL_COLUMNS,
)
DELTAS = TableSpec(
    "deltas",
    f"run_date date, grp string, row_no bigint, snapshot_date date, seq bigint, {CANONICAL_SCHEMA}",
    ("run_date", "grp"),
)


def get_window_dates(
    run_dates: Iterable[date], window_days: int = WINDOW_DAYS
) -> list[date]:
    """Return the sorted snapshot dates in the lookback windows of the given run dates."""
    return sorted(
        {day - timedelta(offset) for day in run_dates for offset in range(window_days)}
    )


def deltas(
    snapshots: DataFrame, run_dates: Sequence[date], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the snapshot rows in the delta of each ``run_date``, using one shuffle for any number of days.

    A row qualifies from the day its previous occurrence leaves the window until it leaves the window itself,
    occurs again or has aired. Snapshots hold a broadcast at most once a day, so the day count bounds the rows per key.
    """
    candidates = snapshots.filter(
        F.col("snapshot_date").isin(get_window_dates(run_dates, window_days))
    )
    candidates = candidates.filter(
        F.col("air_date")
        >= F.greatest("snapshot_date", F.lit(min(run_dates, default=None)))
    )
    day = F.col("snapshot_date")
    key_window = Window.partitionBy(*reversed(BROADCAST_KEY)).orderBy(day)
    validity_bounds = {
        "alone_from": F.greatest(day, F.lag(day).over(key_window) + window_days),
        "alone_until": F.least(
            day + (window_days - 1), F.lead(day).over(key_window) - 1, "air_date"
        ),
    }
    return (
        candidates.withColumns(validity_bounds)
        .filter("alone_from <= alone_until")
        .selectExpr(
            "*", "explode(sequence(0, datediff(alone_until, alone_from))) AS days_later"
        )
        .selectExpr("date_add(alone_from, days_later) AS run_date", *snapshots.columns)
        .filter(F.col("run_date").isin(list(run_dates)))
    )


def with_schedule_row_no(delta: DataFrame) -> DataFrame:
    """Add ``row_no``, the zero-based position in schedule order within each run date and group."""
    return with_row_number(
        delta, ["run_date", "grp"], schedule_order(), "row_no"
    ).select(*DELTA_COLUMNS)


def compute_deltas_from_store(store: Store, runs: Sequence[DayAndGroup]) -> DataFrame:
    """Compute the numbered deltas for ``runs`` from stored snapshots. Missing snapshots are logged and skipped."""
    table = store[SNAPSHOTS]
    partitions = sorted(
        {(day, grp) for run_date, grp in runs for day in get_window_dates([run_date])}
    )
    missing = table.missing(partitions)
    for day in sorted({day for day, _ in missing}):
        log.warning(
            "No snapshot of %s for %s; skipping it",
            day,
            ", ".join(grp for dt, grp in missing if dt == day),
        )
    return with_schedule_row_no(
        deltas(table.read(partitions), sorted({run_date for run_date, _ in runs}))
    )


def run_delta(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    runs: Sequence[DayAndGroup],
    year: int = DEFAULT_YEAR,
    scraped_days: Sequence[date] | None = None,
) -> DataFrame:
    """Resolve and store the snapshot of each (run date, group), then compare it with the previous two days.

    Stored history is reused as is, because aliases change over time. An earlier day is resolved only if it was
    scraped but never stored. Pass ``scraped_days``, if already known, to avoid a scan.
    """
    run_dates = {run_date for run_date, _ in runs}
    if scraped_days is None:
        scraped_days = scrape_days(
            listings.filter(F.col("snapshot_date").isin(get_window_dates(run_dates)))
        )
    if missing_days := sorted(run_dates - set(scraped_days)):
        raise MissingSnapshotError(
            f"There is no raw snapshot for {', '.join(map(str, missing_days))}"
        )
    history = {
        (day, grp)
        for run_date, grp in runs
        for day in get_window_dates([run_date])
        if day in scraped_days
    }
    replace_snapshots(
        store,
        listings,
        aliases,
        sorted({*runs, *store[SNAPSHOTS].missing(history)}),
        year,
    )
    return compute_deltas_from_store(store, runs)


def run_daily_delta(
    store: Store,
    inputs: InputTables,
    run_date: date | None,
    year: int,
    groups: Sequence[str] | None,
) -> tuple[list[DayAndGroup], DataFrame]:
    """Return one day's (run date, group) pairs and their delta. Defaults to all groups on the latest scraped day."""
    aliases = inputs.aliases()
    raw_source, groups = run_concurrently(
        store.spark,
        lambda: RawListingSource(store, inputs),
        lambda: get_group_names(aliases, groups),
    )
    days = raw_source.given_or_latest(run_date)
    runs = list(product(days, groups))
    delta, _ = run_concurrently(
        store.spark,
        lambda: run_delta(
            store,
            raw_source.listings(get_window_dates(days)),
            aliases,
            runs,
            year,
            raw_source.days(),
        ),
        raw_source.remember,
    )
    return runs, delta


@scratch_scope()
def rebuild_deltas(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    run_dates: Sequence[date] | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> None:
    """Recompute deltas from the raw history, overwriting only the given dates and groups (all by default)."""
    table = store[DELTAS]
    days, group_names = run_concurrently(
        store.spark,
        lambda: require_days(listings, run_dates),
        lambda: set(get_group_names(aliases, groups)),
    )
    if groups is None:
        group_names.update(grp for day, grp in table.partitions() if day in days)
    else:
        aliases = aliases.for_groups(group_names)
    delta = with_schedule_row_no(deltas(resolve(listings, aliases, year), days))
    table.replace(delta, product(days, sorted(group_names)), is_clustered=True)


def compute_deltas_with_archive(
    snapshots: DataFrame, days: Sequence[date], archived: DataFrame
) -> DataFrame:
    """Compute the deltas of all days, reading ``days`` from ``snapshots`` and the rest from the archive as stored.

    Desks may have archived the same broadcast on the same day. Such duplicates are excluded from the delta, but
    still suppress occurrences on other days.
    """
    archived_counts = materialize(
        archived.filter(~F.col("snapshot_date").isin(list(days)))
        .groupBy(*reversed(BROADCAST_KEY), "snapshot_date")
        .agg(
            F.count("*").alias("copies"),
            F.min("time_text").alias("time_text"),
            F.min("sport").alias("sport"),
        )
    )
    history = archived_counts.unionByName(
        snapshots.drop("seq").withColumn("copies", F.lit(1))
    )
    delta = deltas(history, [*scrape_days(archived_counts), *days]).filter("copies = 1")
    return delta.select("run_date", "grp", "snapshot_date", *CANONICAL_COLUMNS)


def daily_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Return the delta for one day (the latest scraped by default), numbered in schedule order within each group."""
    _, delta = run_daily_delta(
        Store(spark, output_dir), InputTables(spark, data_dir), run_date, year, groups
    )
    return delta.drop("run_date")


def backfill_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill the deltas for ``run_dates`` (all scraped days by default), and return all stored deltas."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    rebuild_deltas(store, inputs.listings(), inputs.aliases(), run_dates, year, groups)
    return store[DELTAS].read()


def delta_with_stored_history(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the delta for every day, covering both archived snapshots and days that still have raw listings."""
    inputs = InputTables(spark, data_dir)
    return compute_deltas_with_archive(
        resolve(inputs.listings(), inputs.aliases(), year),
        scrape_days(inputs["raw_listings"]),
        parse_archived_broadcasts(inputs.spread("snapshot_files")),
    )
