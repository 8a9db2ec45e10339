"""The link table: fixture-to-channel links and the job that inserted each one.

The table is append-only, and every insert writes its own immutable partitions. It therefore doubles as a change
feed: a reader can request the links added after a given version and scan only those files. Files are bucketed by
the link key, so jobs can check which of their links are new without shuffling the whole table.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.bloom import apply_bloom_filter
from airledger.operators.dedup import keep_first
from airledger.schemas import LINK
from airledger.session import run_concurrently
from airledger.sources.store import Store, TableSpec

INITIAL = "initial"
DAILY = "daily_run"
REPUBLISH = "republish_day_after_edits"
BACKFILL = "backfill_links"
REPLAY = "replay_error_log"

# ``row_no`` and ``pos`` locate a link in its run's delta. ``insert_no`` distinguishes the inserts of a run that was
# published more than once. Bucketing by fixture alone would skew on fixtures with many channels, such as finals.
LINKS = TableSpec(
    "links",
    "fixture_id string, channel string, job string, added_on date, added_by string, insert_no int,"
    " row_no bigint, pos int",
    partition_by=("job", "added_on", "added_by", "insert_no"),
    bucket_by=LINK,
)
UNUSABLE_LINKS = TableSpec("unusable_links", "fixture_id string")

# Run date and group; both are null for links that did not come from a delta.
RunKey = tuple[date | None, str | None]
NO_RUN = (None, None)


class LinkChanges(NamedTuple):
    """The ``links`` added up to table ``version``, with the (job, run date, group) of each insert in ``sources``."""

    version: int
    sources: set[tuple[str, date | None, str | None]]
    links: DataFrame


def init_link_table(store: Store, links: DataFrame) -> None:
    """Seed a new link table with the existing links, quarantining those with a null channel."""

    def quarantine_invalid_links() -> None:
        if not store[UNUSABLE_LINKS].partitions():
            store[UNUSABLE_LINKS].replace(links.filter("channel IS NULL"))

    def insert_initial_links() -> None:
        if not get_inserted_versions(store, INITIAL):
            insert_links(
                store,
                INITIAL,
                with_null_run(links.filter("channel IS NOT NULL").distinct()),
                [NO_RUN],
                1,
            )

    run_concurrently(store.spark, quarantine_invalid_links, insert_initial_links)


def with_null_run(links: DataFrame) -> DataFrame:
    """Add the run columns that ``insert_links`` expects, as nulls, to links that did not come from a delta."""
    run_columns = (
        "date(NULL) AS run_date",
        "string(NULL) AS grp",
        "bigint(NULL) AS row_no",
        "int(NULL) AS pos",
    )
    return links.selectExpr(*LINK, *run_columns)


def insert_links(
    store: Store,
    job: str,
    links: DataFrame,
    runs: Iterable[RunKey],
    source_version: int,
) -> None:
    """Insert the runs' new links in one write. ``links`` must have ``run_date``, ``grp``, ``row_no`` and ``pos``.

    A job persists its results before inserting and passes their version as ``source_version``. After an
    interruption, it can use ``get_inserted_versions`` to find the results that have not been inserted yet.
    """
    table, runs = store[LINKS], list(runs)
    max_insert_nos = Counter()
    for job_name, day, grp, insert_no in table.partitions():
        max_insert_nos[job_name, day, grp] = max(
            max_insert_nos[job_name, day, grp], insert_no
        )
    insert_no = 1 + max((max_insert_nos[job, *run] for run in runs), default=0)
    lineage = {
        "job": F.lit(job),
        "added_on": F.col("run_date"),
        "added_by": F.col("grp"),
        "insert_no": F.lit(insert_no),
    }
    table.replace(
        links.withColumns(lineage),
        [(job, *run, insert_no) for run in runs],
        str(source_version),
    )


def get_inserted_versions(store: Store, job: str) -> dict[RunKey, int]:
    """Return the latest ``source_version`` that the job has inserted for each of its runs."""
    inserts = sorted(
        store[LINKS].partitions().items(), key=lambda item: item[1].version
    )
    return {
        (day, grp): int(metadata.label)
        for (job_name, day, grp, _), metadata in inserts
        if job_name == job
    }


def get_changes_since(store: Store, version: int) -> LinkChanges:
    """Return the links added after the given table version; 0 returns all but those seeded from exports."""
    index = store[LINKS].partitions()
    new_partitions = [
        key
        for key, metadata in index.items()
        if metadata.version > version and key[0] != INITIAL
    ]
    latest_version = max((metadata.version for metadata in index.values()), default=0)
    return LinkChanges(
        latest_version,
        {key[:3] for key in new_partitions},
        store[LINKS].read(new_partitions),
    )


def find_missing_links(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows of ``candidates`` whose exact (fixture, channel) pair is not in ``links``."""
    return candidates.join(links.select(*LINK).distinct(), list(LINK), "left_anti")


def select_new_links(
    candidates: DataFrame, links: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first candidate for each pair missing from the much larger ``links``. Reads ``candidates`` twice.

    Candidates are shuffled to match the bucketing of ``links``, and a Bloom filter prunes most links before the sort.
    """
    # Group by a struct: the plain columns would already satisfy the join's partitioning, so Spark would shuffle links.
    deduped = keep_first(
        candidates.withColumn("link", F.struct(*LINK)).drop(*LINK), ["link"], order_by
    )
    return find_missing_links(
        deduped.select("*", "link.*").drop("link"),
        apply_bloom_filter(links, candidates.select(*LINK)),
    )
