"""Streaming jobs over raw listings: daily deltas, first-seen broadcasts and channel inactivity detection."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.dates import DEFAULT_YEAR, whole_minutes
from airledger.operators.aliases import Aliases
from airledger.operators.joins import join_on
from airledger.plans.delta import WINDOW_DAYS, deltas, get_window_dates
from airledger.plans.resolve import SNAPSHOTS, candidates, deduplicate
from airledger.schemas import (
    BROADCAST_KEY,
    BROADCAST_SCHEMA,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    DayAndGroup,
)
from airledger.session import run_concurrently
from airledger.sources.batches import BatchTable, build_batch_spec
from airledger.sources.inputs import (
    InputTables,
    collect_distinct_values,
    get_group_names,
    scrape_days,
    spread,
)
from airledger.sources.scratch import materialize
from airledger.sources.store import Store, TableSpec, build_partition_filter
from airledger.streaming.runner import start

SILENCE_THRESHOLD_HOURS = 36

# Spark assigns a limited number of files to each task, so capping rows per file lets a task sort its input in memory.
_ROWS_PER_FILE = 50_000

LIVE_DELTAS = TableSpec(
    "live_deltas",
    f"run_date date, {SNAPSHOT_SCHEMA}",
    ("run_date", "grp"),
    compression="zstd",
)
ANNOUNCEMENTS = build_batch_spec(
    "announcements", f"air_week date, {BROADCAST_SCHEMA}, seq bigint", "air_week"
)
CHANNEL_ACTIVITY = TableSpec(
    "channel_activity", "channel string, first_at timestamp_ntz, last_at timestamp_ntz"
)
SILENCES = TableSpec(
    "silences",
    "channel string, silent_from timestamp_ntz, resumed_at timestamp_ntz, silent_minutes bigint",
)


class MergeResult(NamedTuple):
    """Snapshot partitions written by a batch and their rows, valid until the enclosing ``scratch_scope`` exits."""

    partitions: set[DayAndGroup]
    rows: DataFrame


def merge_into_snapshots(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    batch_partitions: set[DayAndGroup],
    year: int = DEFAULT_YEAR,
) -> MergeResult:
    """Merge listings into the snapshots for ``batch_partitions`` and return those that are new or received rows."""
    snapshots = store[SNAPSHOTS]
    affected_partitions = set(snapshots.missing(batch_partitions))
    incoming_df = candidates(listings, aliases, year).select(*SNAPSHOT_COLUMNS)
    if affected_partitions != batch_partitions:
        incoming_df = materialize(
            incoming_df.filter(
                build_partition_filter(SNAPSHOTS.partition_by, batch_partitions)
            )
        )
        affected_partitions.update(
            map(tuple, incoming_df.select(*SNAPSHOTS.partition_by).distinct().collect())
        )
    days = {day for day, _ in affected_partitions}
    merged_df = deduplicate(
        incoming_df.unionByName(snapshots.read(affected_partitions)), days
    )
    if len(days) < WINDOW_DAYS:
        snapshots.replace(merged_df, affected_partitions, has_full_tasks=True)
        return MergeResult(affected_partitions, snapshots.read(affected_partitions))
    # The store splits a broadcast's rows by day. Materializing keeps them adjacent, improving shuffle compression.
    merged_df = merged_df.filter(
        build_partition_filter(SNAPSHOTS.partition_by, affected_partitions)
    )
    merged_df = materialize(
        merged_df, compression=SNAPSHOTS.compression, maxRecordsPerFile=_ROWS_PER_FILE
    )
    snapshots.replace(merged_df, affected_partitions, has_full_tasks=True)
    return MergeResult(affected_partitions, merged_df)


def refresh_deltas(
    store: Store,
    affected_partitions: set[DayAndGroup],
    batch_partitions: set[DayAndGroup],
    merged: MergeResult,
) -> None:
    """Recompute deltas that depend on ``affected_partitions`` and compute any missing for ``batch_partitions``."""
    snapshots = store[SNAPSHOTS]
    dependent_runs = {
        (day + timedelta(offset), grp)
        for day, grp in affected_partitions
        for offset in range(WINDOW_DAYS)
    }
    runs = dependent_runs.intersection(snapshots.partitions()).union(
        store[LIVE_DELTAS].missing(batch_partitions)
    )
    required_partitions = {
        (day, grp) for run_date, grp in runs for day in get_window_dates([run_date])
    }
    window_df = merged.rows.unionByName(
        snapshots.read(required_partitions - merged.partitions)
    )
    store[LIVE_DELTAS].replace(
        deltas(window_df, sorted({run_date for run_date, _ in runs})),
        runs,
        has_full_tasks=True,
    )


def stream_delta_updates(
    store: Store,
    listings: DataFrame,
    aliases: Aliases | Callable[[], Aliases],
    year: int = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming listings into the stored daily snapshots and recompute the dependent deltas.

    A late row can retract previously emitted output, which an append-only operator can't express. Keeping the
    earliest candidate is idempotent and order-independent, so the snapshots are the only state required.

    If ``aliases`` is a callable, it is called to reload the lists for each batch. New names and groups take effect
    from the next batch, and stored rows keep their existing names.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        current_aliases = aliases() if callable(aliases) else aliases
        batch_partitions = set(
            product(
                *run_concurrently(
                    store.spark,
                    lambda: scrape_days(batch_df),
                    lambda: get_group_names(current_aliases),
                )
            )
        )
        merged = merge_into_snapshots(
            store, spread(batch_df), current_aliases, batch_partitions, year
        )
        refresh_deltas(store, merged.partitions, batch_partitions, merged)

    return start(listings, store, "daily_delta", process_batch, every)


def stream_new_broadcasts(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    year: int = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Append each upcoming broadcast to the feed once, in the batch where it first appears.

    Each batch is deduplicated against the feed's matching ``air_week`` partitions, so there is no state to expire.
    A stateful operator would also disable adaptive query execution, which handles skewed keys in the alias joins.
    """
    feed = BatchTable(store[ANNOUNCEMENTS])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upcoming_df = materialize(
            candidates(spread(batch_df), aliases, year)
            .filter("air_date >= snapshot_date")
            .groupBy(*BROADCAST_KEY)
            .agg(F.min("seq").alias("seq"))
            .withColumn("air_week", F.trunc("air_date", "week"))
        )
        weeks = collect_distinct_values(upcoming_df, "air_week")
        feed.append(
            join_on(
                upcoming_df, feed.before(batch_id, weeks), BROADCAST_KEY, "left_anti"
            ),
            batch_id,
            weeks,
        )

    return start(listings, store, "first_sightings", process_batch, every)


def announcements(store: Store) -> DataFrame:
    return BatchTable(store[ANNOUNCEMENTS]).read().drop("air_week")


def merge_activity_periods(periods: DataFrame, threshold_hours: int) -> DataFrame:
    """Merge each channel's ``first_at`` to ``last_at`` intervals that are at most ``threshold_hours`` apart."""
    channel_window = Window.partitionBy("channel").orderBy("first_at", "last_at")
    active_until = F.max("last_at").over(
        channel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_period = F.col("first_at") - active_until > timedelta(
        hours=threshold_hours
    )
    return (
        periods.withColumn("follows_silence", starts_new_period)
        .withColumn("period", F.count_if("follows_silence").over(channel_window))
        .groupBy("channel", "period")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .drop("period")
    )


def monitor_silent_channels(
    store: Store,
    listings: DataFrame,
    threshold_hours: int = SILENCE_THRESHOLD_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the silences table: gaps longer than ``threshold_hours`` in which no listings arrived for a channel.

    The state holds all of a channel's activity periods (one more than the gaps between them), so a late row can
    still shorten or remove any gap. The current time is the latest ``landed_at`` of any channel, not wall-clock time.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # No gap within a tumbling window can exceed the threshold, so its first and last timestamps are sufficient.
        batch_periods = batch_df.groupBy(
            "channel", F.window("landed_at", f"{threshold_hours} hours")
        ).agg(F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at"))
        periods = merge_activity_periods(
            store[CHANNEL_ACTIVITY].read().unionByName(batch_periods.drop("window")),
            threshold_hours,
        )
        store[CHANNEL_ACTIVITY].replace(periods)

        periods = store[CHANNEL_ACTIVITY].read()
        max_event_time = F.lit(
            periods.agg(F.max("last_at").cast("string")).collect()[0][0]
        ).cast("timestamp_ntz")
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("channel").orderBy("first_at")
        )
        silent_from = F.col("last_at")
        silent_until = F.coalesce("resumed_at", max_event_time)
        gaps = periods.withColumn("resumed_at", resumed_at).filter(
            silent_until - silent_from > timedelta(hours=threshold_hours)
        )
        store[SILENCES].replace(
            gaps.withColumns(
                {
                    "silent_from": silent_from,
                    "silent_minutes": whole_minutes(silent_from, silent_until),
                }
            )
        )

    return start(
        listings.select("channel", "landed_at"),
        store,
        "silent_channels",
        process_batch,
        every,
    )


def stream_daily_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Stream all available raw listings and return the resulting daily deltas."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    stream_delta_updates(
        store, inputs.stream("raw_listings"), lambda: inputs.aliases(groups), year
    ).awaitTermination()
    return store[LIVE_DELTAS].read()


def stream_first_sightings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Stream the raw listings and return the announcements feed, with one row per upcoming broadcast."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    stream_new_broadcasts(
        store, inputs.stream("raw_listings"), inputs.aliases(groups), year
    ).awaitTermination()
    return announcements(store)


def stream_silent_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw listings and return all channel inactivity gaps longer than 36 hours, including ongoing ones."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    monitor_silent_channels(store, inputs.stream("raw_listings")).awaitTermination()
    return store[SILENCES].read()
