"""Outbox for exactly-once delivery of new links to the tool that submits them to the fixture database.

Jobs only insert into the link table. ``hand_over`` reads that table's changes since the last checkpoint and writes
them as numbered batches. Each batch records the link table version it covers, so writing the batches also advances
the checkpoint, and a failure at any point neither loses nor duplicates a link.

The tool polls ``pending_batches``, fetches each batch, and acknowledges it once its links are submitted. A batch is
keyed by job, run date, group and batch number, and its files are immutable. This module does not submit links itself.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import UnknownBatchError
from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.keys import EDIT_URL, edit_url
from airledger.operators.joins import join_on
from airledger.operators.ranking import with_row_number
from airledger.plans.backfill import backfill_links
from airledger.plans.daily import daily_run
from airledger.plans.ingest import RawListingSource
from airledger.plans.links import DAILY, REPUBLISH, RunKey, get_changes_since
from airledger.plans.outcomes import REVISIONS
from airledger.plans.publish import publish_day
from airledger.plans.replay import replay_error_log
from airledger.schemas import LINK
from airledger.sources.inputs import InputTables, get_group_names
from airledger.sources.scratch import materialize, scratch_scope
from airledger.sources.store import Store, TableSpec

BATCH_SIZE = 25

# Each job, run date and group has a series of batches. Republishing a day continues the series of its daily run.
SERIES_KEY = ("job", "run_date", "grp")
_PARENT_JOBS = {REPUBLISH: DAILY}

BATCH_KEY = (*SERIES_KEY, "batch_no")
BATCH_SCHEMA = "job string, run_date date, grp string, batch_no bigint"
BATCHES = TableSpec(
    "submission_batches",
    f"links_version int, {BATCH_SCHEMA}, item_no int, batch_links int, fixture_id string, channel string,"
    " edit_url string",
    ("links_version", *SERIES_KEY),
)
MANIFEST = TableSpec(
    "submission_manifest",
    f"links_version int, {BATCH_SCHEMA}, batch_links int",
    BATCHES.partition_by,
)
ACKNOWLEDGED = TableSpec("acknowledged_batches", BATCH_SCHEMA, SERIES_KEY)


def get_last_batched_version(store: Store) -> int:
    """Return the link table version up to which all inserted links have been batched."""
    return max((version for version, *_ in store[BATCHES].partitions()), default=0)


@scratch_scope()
def hand_over(
    store: Store, batch_size: int = BATCH_SIZE, base_url: str = EDIT_URL
) -> None:
    """Write the links inserted by any job since the last checkpoint as new batches, in schedule order.

    The manifest is written last, so it lists only fully written batches.
    """
    if batch_size < 1:
        raise ValueError("A batch must hold at least one link")
    _complete_manifest(store)
    changes = get_changes_since(store, get_last_batched_version(store))
    if series_keys := {
        (_PARENT_JOBS.get(job, job), day, grp) for job, day, grp in changes.sources
    }:
        batches = _assign_batches(
            changes.links, _read_series(store, MANIFEST, series_keys), batch_size
        ).withColumns(
            {
                "links_version": F.lit(changes.version),
                "edit_url": edit_url(F.col("fixture_id"), base_url),
            }
        )
        store[BATCHES].replace(
            batches,
            [(changes.version, *key) for key in series_keys],
            order=["batch_no", "item_no"],
        )
        _complete_manifest(store)


def _assign_batches(
    links: DataFrame, existing_batches: DataFrame, batch_size: int
) -> DataFrame:
    """Assign batch numbers, continuing from ``existing_batches``. Links with no delta position sort by link key."""
    links = links.withColumnsRenamed({"added_on": "run_date", "added_by": "grp"})
    links = links.withColumn("is_sequel", F.col("job").isin(*_PARENT_JOBS)).replace(
        _PARENT_JOBS, subset="job"
    )
    numbered = with_row_number(
        links, SERIES_KEY, ["is_sequel", "insert_no", "row_no", "pos", *LINK], "place"
    )
    batch_offsets = existing_batches.groupBy(*SERIES_KEY).agg(
        F.expr("max(batch_no) + 1 AS first_batch")
    )
    return (
        join_on(numbered, batch_offsets, SERIES_KEY, "left")
        .withColumn(
            "batch_no", F.expr(f"coalesce(first_batch, 0) + place DIV {batch_size}")
        )
        .select(
            *BATCH_KEY,
            F.expr(f"int(place % {batch_size}) AS item_no"),
            F.count("*")
            .over(Window.partitionBy(*BATCH_KEY))
            .cast("int")
            .alias("batch_links"),
            *LINK,
        )
    )


def _complete_manifest(store: Store) -> None:
    if missing_partitions := store[MANIFEST].missing(store[BATCHES].partitions()):
        store[MANIFEST].replace(
            store[BATCHES].read(missing_partitions).filter("item_no = 0"),
            missing_partitions,
        )


def _read_series(
    store: Store, spec: TableSpec, series_keys: Collection[tuple]
) -> DataFrame:
    table = store[spec]
    return table.read(
        key for key in table.partitions() if key[-len(SERIES_KEY) :] in series_keys
    ).drop("links_version")


def pending_batches(store: Store) -> DataFrame:
    """Return the unacknowledged batches with their link counts, in submission order."""
    pending = join_on(
        store[MANIFEST].read(), store[ACKNOWLEDGED].read(), BATCH_KEY, "left_anti"
    )
    return pending.drop("links_version").orderBy("run_date", "grp", "job", "batch_no")


def _existing_batch_numbers(
    store: Store, spec: TableSpec, series_key: tuple, batch_numbers: set[int]
) -> set[int]:
    """Return the subset of ``batch_numbers`` present in the table for the given series."""
    rows = _read_series(store, spec, [series_key]).filter(
        F.col("batch_no").isin(list(batch_numbers))
    )
    return {row.batch_no for row in rows.collect()}


def _require_batches(store: Store, series_key: tuple, batch_numbers: set[int]) -> None:
    if unknown := sorted(
        batch_numbers
        - _existing_batch_numbers(store, MANIFEST, series_key, batch_numbers)
    ):
        series_name = " ".join(str(part) for part in series_key if part is not None)
        raise UnknownBatchError(
            f"{series_name} has no batch {', '.join(map(str, unknown))}"
        )


def fetch_batch(
    store: Store, run_key: RunKey, batch_no: int, job: str = DAILY
) -> DataFrame:
    """Return the links of one batch in order. The files are sorted by batch, so the scan skips most of them."""
    _require_batches(store, (job, *run_key), {batch_no})
    return (
        _read_series(store, BATCHES, [(job, *run_key)])
        .filter(F.col("batch_no") == batch_no)
        .orderBy("item_no")
    )


def acknowledge(
    store: Store, run_key: RunKey, batch_numbers: Iterable[int], job: str = DAILY
) -> None:
    """Mark the given batches as submitted. Idempotent.

    A batch missing from the manifest is rejected; otherwise it would count as submitted as soon as it was created.
    """
    requested_numbers = set(batch_numbers)
    series_key = (job, *run_key)
    _require_batches(store, series_key, requested_numbers)
    if new_numbers := requested_numbers - _existing_batch_numbers(
        store, ACKNOWLEDGED, series_key, requested_numbers
    ):
        batches = (
            _read_series(store, MANIFEST, [series_key])
            .filter(F.col("batch_no").isin(list(new_numbers)))
            .select(*BATCH_KEY)
        )
        store[ACKNOWLEDGED].replace(
            store[ACKNOWLEDGED].read([series_key]).union(batches), [series_key]
        )


@scratch_scope()
def acknowledge_all(store: Store, batches: DataFrame) -> None:
    """Mark batches from any series as submitted in a single write. Batches that aren't pending are ignored."""
    new_acks = materialize(
        join_on(
            pending_batches(store).select(*BATCH_KEY),
            batches.select(*BATCH_KEY),
            BATCH_KEY,
            "left_semi",
        )
    )
    series_keys = set(map(tuple, new_acks.select(*SERIES_KEY).distinct().collect()))
    store[ACKNOWLEDGED].replace(
        store[ACKNOWLEDGED].read(series_keys).union(new_acks), series_keys
    )


def link_submission_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    run_date: date | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Publish a day's delta and return its new links, stored in ordered batches for the submission tool.

    Revised groups are batched without republishing, because the unedited aliases would revert their snapshots.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    listing_source = RawListingSource(store, inputs)
    run_dates = listing_source.given_or_latest(run_date)
    listing_source.remember()
    revised_groups = {
        grp for day, grp, _ in store[REVISIONS].partitions() if day in run_dates
    }
    group_names = (
        {*get_group_names(inputs.aliases()), *revised_groups}
        if groups is None
        else set(groups)
    )
    if run_dates and group_names - revised_groups:
        publish_day(
            store, inputs, run_dates[0], year, sorted(group_names - revised_groups)
        )
    hand_over(store, batch_size)
    return _read_series(
        store, BATCHES, set(product([DAILY], run_dates, group_names))
    ).drop("job")


def hand_over_new_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Run the error log replay, backfill and daily jobs on one store, and return the batches of new links."""
    store = Store(spark, output_dir)
    replay_error_log(spark, data_dir, store.root)
    hand_over(store, batch_size)
    for job in (backfill_links, daily_run):
        job(spark, data_dir, store.root, year=year)
        hand_over(store, batch_size)
    return store[BATCHES].read().select(*BATCH_KEY, "item_no", *LINK)
