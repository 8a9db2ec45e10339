"""Daily pipeline: process every pending day, from guide pages to published links.

Each stage processes all days in one pass and persists its output. A stage is complete for a day if and only if
its table contains that day, so an interrupted run can be restarted and skips completed work. A daily run reads
only the scrape files that are new or contain a day in its window.
"""

from collections.abc import Sequence
from datetime import date, time
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession

from airledger.errors import MissingSnapshotError
from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.plans.delta import DELTAS, compute_deltas_from_store, get_window_dates
from airledger.plans.ingest import RAW_SNAPSHOTS, RawListingSource
from airledger.plans.links import init_link_table
from airledger.plans.outcomes import OUTCOMES, find_unlinked_runs
from airledger.plans.publish import (
    DEFAULT_RUN_TIME,
    publish_runs,
    compute_run_counts,
    find_unlogged_runs,
)
from airledger.plans.resolve import replace_snapshots, get_resolved_partitions
from airledger.schemas import DayAndGroup
from airledger.session import run_concurrently
from airledger.sources.audit_log import HEADERS
from airledger.sources.inputs import InputTables, get_group_names
from airledger.sources.landing import LandedTable
from airledger.sources.page_files import PageFolder
from airledger.sources.scratch import scratch_scope
from airledger.sources.store import Partition, Store, TableSpec

_TABLES = ("guide_pages", "raw_listings", "lookup_responses", "broadcast_links")
_ALIAS_TABLES = ("channel_aliases", "comp_aliases", "team_aliases")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
    run_time: time = DEFAULT_RUN_TIME,
    strict: bool = False,
    aliases: Aliases | None = None,
    redo: bool = False,
    page_folder: str | None = None,
    repair: bool = False,
    free_form: bool = False,
) -> DataFrame:
    """Run the ingest, resolve, compare and publish stages, and return the counts per run date and group.

    Args:
        data_dir: Directory containing the input tables.
        output_dir: Store to write to and resume from. If omitted, results last only for the application's lifetime.
        run_dates: Dates to process. Defaults to the days that have pages but no raw listings.
        year: Year used to parse the guide's date headings.
        groups: Groups to process. Defaults to every group that tracks a competition.
        run_time: Time of day written to the audit logs. The system clock is never read.
        strict: Fail on a tracked listing with an unparseable date instead of quarantining it.
        aliases: Overrides the alias tables in ``data_dir``.
        redo: Resolve, compare and publish the run dates even if they are complete, e.g. after fixing an alias.
            Only new links and messages are added. If such a run is interrupted, restart it with ``redo``.
        page_folder: Directory of landed HTML files to ingest instead of the ``guide_pages`` table.
        repair: Add the end tags implied by the HTML standard, for a guide that leaves its items unclosed.
        free_form: Also parse free-form headings and times, such as "Mon 15th of December" and "7 pm".
    """
    inputs = InputTables(spark, data_dir)
    inputs.check(*_TABLES, *(() if aliases else _ALIAS_TABLES))
    aliases, store = aliases or inputs.aliases(), Store(spark, output_dir)
    groups, raw_source, pages = run_concurrently(
        spark,
        lambda: get_group_names(aliases, groups),
        lambda: RawListingSource(store, inputs),
        lambda: (
            PageFolder(spark, page_folder)
            if page_folder
            else LandedTable(store, inputs, "guide_pages")
        ),
    )
    available_days = {*pages.days(), *raw_source.days()}
    run_dates = sorted(
        set(pages.days()).difference(raw_source.given_days())
        if run_dates is None
        else set(run_dates)
    )
    if missing_days := [str(day) for day in run_dates if day not in available_days]:
        raise MissingSnapshotError(
            f"There are neither pages nor raw listings for {', '.join(missing_days)}"
        )
    window_dates = [day for day in get_window_dates(run_dates) if day in available_days]
    runs = list(product(run_dates, groups))
    forced_runs = set(runs if redo else ())

    def get_pending_runs(spec: TableSpec) -> list[DayAndGroup]:
        return runs if redo else store[spec].missing(runs)

    @scratch_scope()
    def compute_deltas() -> None:
        raw_source.ingest(pages, aliases.channels, window_dates, repair)
        if unresolved := sorted(
            set(product(window_dates, groups))
            - (get_resolved_partitions(store) - forced_runs)
        ):
            listings = raw_source.listings(day for day, _ in unresolved)
            replace_snapshots(
                store, listings, aliases, unresolved, year, strict, free_form
            )
        if pending_runs := get_pending_runs(DELTAS):
            store[DELTAS].replace(
                compute_deltas_from_store(store, pending_runs),
                pending_runs,
                is_clustered=True,
            )

    run_concurrently(
        spark, compute_deltas, lambda: init_link_table(store, inputs["broadcast_links"])
    )
    delta = store[DELTAS].read(runs)
    publish_runs(
        store, delta, inputs["lookup_responses"], get_pending_runs(OUTCOMES), run_time
    )
    return compute_run_counts(delta, store[OUTCOMES].read(runs), runs)


def get_completed_stages(store: Store) -> dict[str, set[Partition]]:
    """Return the completed partitions per stage: days for ``ingested``, (day, group) pairs for later stages."""
    published = set(store[OUTCOMES].partitions())
    unlogged = chain.from_iterable(
        runs
        for status in HEADERS
        for runs in find_unlogged_runs(store, status).values()
    )
    return {
        "ingested": set(store[RAW_SNAPSHOTS].partitions()),
        "resolved": get_resolved_partitions(store),
        "compared": set(store[DELTAS].partitions()),
        "published": published,
        "linked": published.difference(find_unlinked_runs(store)),
        "logged": published.difference(unlogged),
    }
