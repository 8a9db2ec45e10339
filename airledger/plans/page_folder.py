"""Ingest HTML guide pages from a landing folder and export one dated raw CSV file per new day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.plans.folders import RAW_FOLDER
from airledger.plans.ingest import RAW_SNAPSHOTS, RawListingSource
from airledger.sources.inputs import InputTables
from airledger.sources.page_files import PageFolder
from airledger.sources.snapshot_csv import DailyCsvFolder, write_raw_csv
from airledger.sources.store import Store


def export_raw_snapshots(store: Store, folder: str) -> None:
    """Export each ingested day missing from the folder as one CSV file in scrape order."""
    table = store[RAW_SNAPSHOTS]
    if missing_days := sorted(
        table.partitions().keys() - DailyCsvFolder(store.spark, folder).days()
    ):
        write_raw_csv(
            table.read(missing_days).withColumn("seq", F.struct("page_id", "item_no")),
            folder,
            missing_days,
        )


def ingest_page_folder(
    store: Store, inputs: InputTables, page_folder: str, repair: bool = False
) -> DataFrame:
    """Ingest the folder's days that have no raw listings yet, and return the stored listings with their ``encoding``.

    Each day is persisted first and exported from the table, so an interrupted run can resume without its page files.
    """
    RawListingSource(store, inputs).ingest(
        PageFolder(store.spark, page_folder), inputs["channel_aliases"], repair=repair
    )
    export_raw_snapshots(store, store.folder(RAW_FOLDER))
    return store[RAW_SNAPSHOTS].read()
