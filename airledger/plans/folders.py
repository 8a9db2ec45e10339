"""Compute the delta for a desk that keeps its data in CSV files, and import its snapshots into a store.

    <root>/_logs/scraped_2025_12_22.csv               one day's raw listings
    <root>/<group>/logs/scraped_2025_12_21_df.csv     a resolved snapshot

The root directory also contains the alias folders, and is treated as read-only.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.plans.delta import run_delta, get_window_dates
from airledger.plans.resolve import SNAPSHOTS
from airledger.schemas import DayAndGroup
from airledger.sources.inputs import get_group_names
from airledger.sources.snapshot_csv import (
    read_raw_csv,
    read_resolved_csv,
    find_resolved_partitions,
)
from airledger.sources.store import Store

RAW_FOLDER = "_logs"


def import_snapshot_files(
    store: Store, root: str, partitions: Iterable[DayAndGroup]
) -> None:
    """Import the given partitions that exist as CSV snapshots but not in the store, without reapplying aliases."""
    if to_import := find_resolved_partitions(
        store.spark, root, store[SNAPSHOTS].missing(partitions)
    ):
        store[SNAPSHOTS].replace(
            read_resolved_csv(store.spark, root, to_import).withColumnRenamed(
                "row_no", "seq"
            ),
            to_import,
        )


def run_delta_from_folders(
    store: Store,
    root: str,
    aliases: Aliases,
    run_date: date,
    groups: Sequence[str] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Resolve the raw CSV file for ``run_date``, store the snapshots and compare them with the previous two days."""
    listings = read_raw_csv(
        store.spark, f"{root}/{RAW_FOLDER}", [run_date]
    ).withColumnRenamed("row_no", "seq")
    groups = get_group_names(aliases, groups)
    import_snapshot_files(
        store, root, product(get_window_dates([run_date])[:-1], groups)
    )
    return run_delta(store, listings, aliases, list(product([run_date], groups)), year)
