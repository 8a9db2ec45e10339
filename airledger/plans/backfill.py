"""Backfill jobs that replay publishing over the full history and build the lookup requests it needs."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.keys import SEARCH_URL, lookup_key, search_url
from airledger.operators.lookups import get_live_fixtures, look_up
from airledger.plans.delta import deltas, with_schedule_row_no
from airledger.plans.links import (
    BACKFILL,
    LINKS,
    select_new_links,
    insert_links,
    get_inserted_versions,
    init_link_table,
)
from airledger.plans.outcomes import link_stored_outcomes
from airledger.plans.resolve import require_days, resolve, resolve_dates
from airledger.schemas import LINK, DayAndGroup
from airledger.session import run_concurrently
from airledger.sources.inputs import InputTables, get_group_names, scrape_days
from airledger.sources.scratch import scratch_scope
from airledger.sources.store import Store, TableSpec

SUBMISSIONS = TableSpec(
    "submissions",
    "run_date date, fixture_id string, channel string, grp string, submissions bigint, row_no bigint, pos int",
    ("run_date", "grp"),
)


def compute_all_deltas(
    inputs: InputTables, year: int = DEFAULT_YEAR, groups: Sequence[str] | None = None
) -> DataFrame:
    """Return the broadcasts in every scraped day's delta, for jobs that don't need row order or air times."""
    return deltas(
        resolve_dates(inputs.listings(), inputs.aliases(groups), year),
        scrape_days(inputs["raw_listings"]),
    )


def store_submissions(
    store: Store, delta: DataFrame, responses: DataFrame, runs: Iterable[DayAndGroup]
) -> None:
    """Write each link's submission count and first position per run of a numbered delta, skipping stored runs."""
    submissions = (
        look_up(delta, get_live_fixtures(responses))
        .groupBy("run_date", "grp", *LINK)
        .agg(
            F.count("*").alias("submissions"),
            F.expr("min(struct(row_no, pos)) AS first"),
        )
    )
    table = store[SUBMISSIONS]
    table.replace(submissions.select("*", "first.*"), table.missing(runs))


@scratch_scope()
def merge_submissions(store: Store) -> None:
    """Insert submitted links that are missing from the link table, skipping runs that were already merged."""
    link_stored_outcomes(store)
    stored_partitions = store[SUBMISSIONS].partitions()
    if pending_runs := sorted(
        stored_partitions.keys() - get_inserted_versions(store, BACKFILL)
    ):
        new_links = select_new_links(
            store[SUBMISSIONS].read(pending_runs),
            store[LINKS].read(in_buckets=True),
            ["run_date", "grp"],
        )
        version = max(partition.version for partition in stored_partitions.values())
        insert_links(store, BACKFILL, new_links, pending_runs, version)


def links_with_submissions(store: Store) -> DataFrame:
    totals = (
        store[SUBMISSIONS]
        .read()
        .groupBy(*LINK)
        .agg(F.sum("submissions").alias("submissions"))
    )
    links = store[LINKS].read().select(*LINK, "added_on", "added_by")
    return links.join(totals, list(LINK), "left").fillna({"submissions": 0})


def lookup_requests(
    delta: DataFrame, responses: DataFrame, base_url: str = SEARCH_URL
) -> DataFrame:
    """Build one request per run date and lookup key rather than per delta row, as the key excludes the channel."""
    requests = delta.groupBy("run_date", lookup_key().alias("lookup_key")).agg(
        F.count("*").alias("delta_rows"), F.count_distinct("channel").alias("channels")
    )
    response_keys = (
        responses.select("lookup_key").distinct().withColumn("answered", F.lit(True))
    )
    return (
        requests.join(response_keys, "lookup_key", "left")
        .withColumn("url", search_url(F.col("lookup_key"), base_url))
        .selectExpr(
            "run_date",
            "lookup_key",
            "url",
            "delta_rows",
            "channels",
            "answered IS NOT NULL AS answered",
        )
    )


def backfill_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Publish every day's delta, oldest first, and return the link table with who added each link and when."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    aliases = inputs.aliases(groups)
    days, groups = run_concurrently(
        spark,
        lambda: require_days(inputs["raw_listings"], run_dates),
        lambda: get_group_names(aliases),
    )

    @scratch_scope()
    def store_missing_submissions() -> None:
        if missing_runs := store[SUBMISSIONS].missing(product(days, groups)):
            delta = deltas(
                resolve(inputs.listings(), aliases, year),
                sorted({day for day, _ in missing_runs}),
            )
            store_submissions(
                store,
                with_schedule_row_no(delta),
                inputs["lookup_responses"],
                missing_runs,
            )

    run_concurrently(
        spark,
        lambda: init_link_table(store, inputs["broadcast_links"]),
        store_missing_submissions,
    )
    merge_submissions(store)
    return links_with_submissions(store)


def build_lookup_requests(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct lookup requests for each day's delta, flagging those that have a stored response."""
    inputs = InputTables(spark, data_dir)
    return lookup_requests(
        compute_all_deltas(inputs, year, groups), inputs["lookup_responses"]
    )
