"""Repair ingested days with late-arriving pages from channels that were missing from the original scrape.

A repair is computed from the originally ingested listings and the pages, never from the files it overwrites.
It is therefore idempotent: a rerun, even after an interruption, writes the same files and adds no duplicates.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.operators.joins import join_on
from airledger.plans.folders import RAW_FOLDER
from airledger.plans.ingest import (
    LISTING_FIELDS,
    extract_items,
    items_to_listings,
    get_listed_channels,
)
from airledger.plans.resolve import require_days, resolve, schedule_order
from airledger.schemas import CANONICAL_COLUMNS
from airledger.session import run_concurrently
from airledger.sources.inputs import InputTables, get_group_names, scrape_days
from airledger.sources.scratch import materialize, create_scratch_folder
from airledger.sources.snapshot_csv import (
    DailyCsvFolder,
    find_resolved_partitions,
    write_raw_csv,
    write_resolved_csv,
)
from airledger.sources.store import build_partition_filter

_SCRAPE_KEY = ("snapshot_date", "channel")


def extract_late_listings(
    pages: DataFrame, listings: DataFrame, channel_aliases: DataFrame
) -> DataFrame:
    """Extract listings from all pages of listed channels with no raw listings that day. Other pages are not parsed."""
    landed_keys = join_on(
        pages.select(*_SCRAPE_KEY).distinct(),
        get_listed_channels(channel_aliases),
        ["channel"],
        "left_semi",
    )
    late_keys = materialize(
        join_on(
            landed_keys,
            listings.select(*_SCRAPE_KEY).distinct(),
            _SCRAPE_KEY,
            "left_anti",
        )
    )
    return items_to_listings(
        extract_items(join_on(pages, late_keys, _SCRAPE_KEY, "left_semi"))
    )


def append_late_listings(listings: DataFrame, late_listings: DataFrame) -> DataFrame:
    """Union the on-time and late listings, with a ``seq`` that sorts the late ones last.

    ``seq`` is only used for comparison, so a struct avoids having to number the rows.
    """
    columns = (*_SCRAPE_KEY, *LISTING_FIELDS)
    on_time = listings.selectExpr(
        "struct(false AS is_late, seq AS id, 0 AS item_no) AS seq", *columns
    )
    return on_time.union(
        late_listings.selectExpr(
            "struct(true AS is_late, page_id AS id, item_no) AS seq", *columns
        )
    )


def export_missing_days(
    root: str,
    listings: DataFrame,
    aliases: Aliases,
    days: Sequence[date],
    groups: Sequence[str],
    year: int,
) -> None:
    """Write any missing raw and resolved CSV snapshots for ``days``, leaving existing files unchanged."""
    spark = listings.sparkSession
    raw_root = f"{root}/{RAW_FOLDER}"

    def export_raw() -> None:
        if missing_days := sorted(
            set(days).difference(DailyCsvFolder(spark, raw_root).days())
        ):
            write_raw_csv(listings, raw_root, missing_days)

    def export_resolved() -> None:
        partitions = set(product(days, groups))
        if missing_partitions := sorted(
            partitions.difference(find_resolved_partitions(spark, root, partitions))
        ):
            snapshots = resolve(
                listings, aliases, year, days={day for day, _ in missing_partitions}
            )
            snapshots = snapshots.filter(
                build_partition_filter(("snapshot_date", "grp"), missing_partitions)
            )
            write_resolved_csv(snapshots, root, missing_partitions, schedule_order())

    run_concurrently(spark, export_raw, export_resolved)


def repair_days(
    root: str,
    pages: DataFrame,
    listings: DataFrame,
    aliases: Aliases,
    days: Sequence[date],
    groups: Sequence[str],
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Overwrite the raw and resolved CSV snapshots for ``days`` to include late listings, and return the snapshots.

    A late listing replaces an existing row only if its air date is earlier. ``from_late_page`` flags the late rows.
    """
    date_filter = F.col("snapshot_date").isin(list(days))
    listings = listings.filter(date_filter)
    merged = append_late_listings(
        listings,
        materialize(
            extract_late_listings(pages.filter(date_filter), listings, aliases.channels)
        ),
    )
    snapshots = materialize(resolve(merged, aliases.for_groups(groups), year))
    if days:
        run_concurrently(
            listings.sparkSession,
            lambda: write_raw_csv(merged, f"{root}/{RAW_FOLDER}", days),
            lambda: write_resolved_csv(
                snapshots, root, product(days, groups), schedule_order()
            ),
        )
    return snapshots.selectExpr(
        "grp", "snapshot_date", *CANONICAL_COLUMNS, "seq.is_late AS from_late_page"
    )


def reingest_late_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Repair the daily CSV snapshots of ingested days with late-arriving pages, and return those days' snapshots."""
    inputs = InputTables(spark, data_dir)
    root = output_dir or create_scratch_folder(spark)
    listings = inputs.listings()
    aliases = inputs.aliases()
    ingested_days, landed_days, groups = run_concurrently(
        spark,
        lambda: require_days(inputs["raw_listings"], days),
        lambda: scrape_days(inputs["guide_pages"]),
        lambda: get_group_names(aliases),
    )
    export_missing_days(root, listings, aliases, ingested_days, groups, year)
    days_to_repair = [day for day in ingested_days if day in landed_days]
    return repair_days(
        root,
        inputs.spread("guide_pages"),
        listings,
        aliases,
        days_to_repair,
        groups,
        year,
    )
