"""Keep deltas up to date as aliases are edited, without restarting the stream or changing pre-edit history."""

from collections.abc import Collection
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.plans.alias_edits import build_alias_history, get_valid_edits
from airledger.plans.resolve import SNAPSHOTS, resolve
from airledger.schemas import INPUT_TABLES, DayAndGroup
from airledger.session import run_concurrently
from airledger.sources.batches import BatchTable, build_batch_spec
from airledger.sources.inputs import InputTables, get_group_names, scrape_days, spread
from airledger.sources.store import Store
from airledger.streaming.listings import (
    LIVE_DELTAS,
    merge_into_snapshots,
    refresh_deltas,
)
from airledger.streaming.runner import start

LANDED_LISTINGS = build_batch_spec(
    "landed_listings", INPUT_TABLES["raw_listings"], "snapshot_date"
)
LANDED_EDITS = build_batch_spec("landed_edits", INPUT_TABLES["alias_edits"])


def find_stale_snapshots(
    edits: DataFrame, days: Collection[date], groups: Collection[str]
) -> set[DayAndGroup]:
    """Return the (day, group) partitions invalidated by late edits.

    An edit affects all later days for its group, or for every group if it is a channel edit.
    """
    first_edit_dates = dict(
        get_valid_edits(edits)
        .groupBy("grp")
        .agg(F.min(F.to_date("edited_at")))
        .collect()
    )
    return {
        (day, grp)
        for day, grp in product(days, groups)
        if any(first_edit_dates.get(scope, day) < day for scope in (grp, None))
    }


def stream_with_alias_edits(
    store: Store,
    listings: DataFrame,
    edits: DataFrame,
    aliases: Aliases,
    year: int = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Resolve incoming listings with the aliases effective on their snapshot date, and update snapshots and deltas.

    ``aliases`` holds the initial lists, and each edit takes effect the day after it was made. Listings are merged
    into their daily snapshot. A late edit can also remove rows or create a group, so raw listings are retained by
    day and used to recompute only the (day, group) partitions that the edit invalidates.
    """
    listing_log = BatchTable(store[LANDED_LISTINGS])
    edit_log = BatchTable(store[LANDED_EDITS])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_listings = batch_df.filter("seq IS NOT NULL").select(*listings.columns)
        batch_edits = batch_df.filter("seq IS NULL").select(*edits.columns).distinct()
        days = scrape_days(batch_listings)
        run_concurrently(
            store.spark,
            lambda: listing_log.append(
                batch_listings, batch_id, days, has_full_tasks=True
            ),
            lambda: edit_log.append(
                batch_edits.join(edit_log.before(batch_id), "edit_id", "left_anti"),
                batch_id,
            ),
        )
        alias_history = build_alias_history(aliases, edit_log.read())
        # A late removal can undo a group's creation, in which case its stored snapshots must be emptied.
        groups = {
            *get_group_names(alias_history),
            *(grp for _, grp in store[SNAPSHOTS].partitions()),
        }
        if stale_partitions := find_stale_snapshots(
            edit_log.of(batch_id), listing_log.days(), groups
        ):
            stale_days = {day for day, _ in stale_partitions}
            snapshots = resolve(
                spread(listing_log.read(stale_days)),
                alias_history,
                year,
                days=stale_days,
            )
            store[SNAPSHOTS].replace(snapshots, stale_partitions, has_full_tasks=True)
        batch_partitions = set(product(days, groups))
        merged = merge_into_snapshots(
            store,
            spread(listing_log.of(batch_id)),
            alias_history,
            batch_partitions - stale_partitions,
            year,
        )
        refresh_deltas(
            store, merged.partitions | stale_partitions, batch_partitions, merged
        )

    return start(
        listings.unionByName(edits, allowMissingColumns=True),
        store,
        "alias_refresh",
        process_batch,
        every,
    )


def stream_alias_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Stream listings and alias edits and return all daily deltas, using the aliases as of each snapshot date."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    listings = inputs.stream("raw_listings")
    edits = inputs.stream("alias_edits")
    stream_with_alias_edits(
        store, listings, edits, inputs.aliases(), year
    ).awaitTermination()
    return store[LIVE_DELTAS].read()
