"""Streaming extraction of listings from guide pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.dedup import keep_first
from airledger.operators.joins import join_on
from airledger.plans.ingest import LISTING_SCHEMA, page_listings
from airledger.sources.batches import BatchTable, build_batch_spec
from airledger.sources.inputs import InputTables, scrape_days, spread
from airledger.sources.store import Store
from airledger.streaming.runner import start

STREAMED_LISTINGS = build_batch_spec(
    "streamed_listings",
    f"snapshot_date date, channel string, item_no int, {LISTING_SCHEMA}, page_id bigint, digest string",
    "snapshot_date",
)

_PAGE_KEY = ("snapshot_date", "channel", "digest")


def ingest_arriving_pages(
    store: Store, pages: DataFrame, channel_aliases: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct page's listings to the raw table once, regardless of duplicate or late delivery.

    Stored rows include their page's SHA-256 hash, so the table itself serves as the deduplication state. It needs
    no expiry, and each batch reads only the partitions for its own snapshot dates.
    """
    raw_table = BatchTable(store[STREAMED_LISTINGS])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = scrape_days(batch_df)
        seen_pages = raw_table.before(batch_id, days).select(*_PAGE_KEY).distinct()
        listings = page_listings(
            spread(batch_df).withColumn("digest", F.sha2("html", 256)), channel_aliases
        )
        new_df = keep_first(
            join_on(listings, seen_pages, _PAGE_KEY, "left_anti"),
            ["item_no", *_PAGE_KEY],
            ["page_id"],
        )
        raw_table.append(new_df, batch_id, days)

    return start(pages, store, "ingest_pages", process_batch, every)


def streamed_listings(store: Store) -> DataFrame:
    return BatchTable(store[STREAMED_LISTINGS]).read().drop("page_id", "digest")


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the guide pages of configured channels and return their listings, ignoring duplicate pages."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    ingest_arriving_pages(
        store, inputs.stream("guide_pages"), inputs["channel_aliases"]
    ).awaitTermination()
    return streamed_listings(store)
