"""Ingest stage: parse landed guide pages into raw listings, stored as one snapshot per day."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import MissingSnapshotError
from airledger.functions.dates import explode_days
from airledger.functions.keys import GUIDE_URL, guide_url
from airledger.functions.markup import MIN_TOKENS, extract_page_items
from airledger.functions.names import split_comp_prefix
from airledger.operators.joins import join_on
from airledger.operators.ranking import with_row_number
from airledger.session import run_concurrently, use_small_batches
from airledger.sources.inputs import InputTables, scrape_days
from airledger.sources.landing import LandedTable
from airledger.sources.page_files import PageFolder
from airledger.sources.store import Store, TableSpec

LISTING_FIELDS = ("date_text", "time_text", "sport", "teams", "comp")
LISTING_SCHEMA = ", ".join(f"{name} string" for name in LISTING_FIELDS)

# Scrape order is (page_id, item_no). The encoding column is set only for pages that landed as files.
RAW_SNAPSHOTS = TableSpec(
    "raw_snapshots",
    f"page_id bigint, item_no int, snapshot_date date, {LISTING_SCHEMA}, channel string, encoding string",
    ("snapshot_date",),
)


def extract_items(pages: DataFrame, repair: bool = False) -> DataFrame:
    """Explode each page's ``html`` into one row per item under a date heading: ``item_no``, ``date_text``, ``tokens``.

    An unclosed element ends with its parent or, if ``repair`` is set, where the HTML standard implies its end tag.
    """
    use_small_batches(pages.sparkSession)
    page_cols = [column for column in pages.columns if column != "html"]
    items = pages.select(
        *page_cols, extract_page_items(F.col("html"), repair).alias("items")
    )
    return items.selectExpr(*page_cols, "posexplode(items) AS (item_no, item)").select(
        *page_cols, "item_no", "item.*"
    )


def items_to_listings(items: DataFrame, trim: bool = False) -> DataFrame:
    """Keep the items that are listings and map their tokens to columns.

    The tokens are time, sport, a label (dropped), teams and competition. If an item has only four tokens, the
    last one is parsed as ``Competition: teams``.
    """
    tokens = F.col("tokens")
    has_comp = F.size(tokens) > MIN_TOKENS
    comp_prefix, teams_text = split_comp_prefix(tokens[3], trim)
    fields = {
        "time_text": tokens[0],
        "sport": tokens[1],
        "teams": F.when(has_comp, tokens[3]).otherwise(teams_text),
        "comp": F.when(has_comp, tokens[4]).otherwise(comp_prefix),
    }
    return items.filter(F.size(tokens) >= MIN_TOKENS).withColumns(fields).drop("tokens")


def get_listed_channels(channel_aliases: DataFrame) -> DataFrame:
    """Return the distinct channel keys to scrape."""
    return (
        channel_aliases.selectExpr("source_name AS channel")
        .filter("channel IS NOT NULL")
        .distinct()
    )


def page_listings(
    pages: DataFrame,
    channel_aliases: DataFrame,
    trim: bool = False,
    repair: bool = False,
) -> DataFrame:
    """Extract the listings from the pages of the channels in ``channel_aliases``."""
    # Join last so that the large HTML column is parsed in the scan stage and never shuffled.
    listings = items_to_listings(extract_items(pages, repair), trim)
    return join_on(
        listings, get_listed_channels(channel_aliases), ["channel"], "left_semi"
    )


def get_pending_days(pages: DataFrame, listings: DataFrame) -> list[date]:
    """Return the days that have landed pages but no raw listings yet."""
    landed_days = scrape_days(pages)
    ingested_days = scrape_days(
        listings.filter(F.col("snapshot_date").isin(landed_days))
    )
    return [day for day in landed_days if day not in ingested_days]


def ingest_days(
    store: Store,
    pages: DataFrame,
    channel_aliases: DataFrame,
    days: Sequence[date],
    repair: bool = False,
) -> None:
    """Write a raw snapshot for each of ``days`` that is not yet complete, even if it has no listings."""
    table = store[RAW_SNAPSHOTS]
    missing_days = table.missing(days)
    # Predicates can't be pushed down through the parser, so filter first to prune the scan.
    listings = page_listings(
        pages.filter(F.col("snapshot_date").isin(missing_days)),
        channel_aliases,
        repair=repair,
    )
    if "encoding" not in pages.columns:
        listings = listings.withColumn("encoding", F.lit(None).cast("string"))
    table.replace(listings, missing_days)


class RawListingSource:
    """Provides the raw listings of every scraped day, from the input table or the store's ingested snapshots."""

    def __init__(self, store: Store, inputs: InputTables):
        self._store = store
        self._given = LandedTable(store, inputs, "raw_listings")

    def given_days(self) -> list[date]:
        """Return the days present in the input table."""
        return self._given.days()

    def days(self) -> list[date]:
        return sorted({*self.given_days(), *self._store[RAW_SNAPSHOTS].partitions()})

    def given_or_latest(self, day: date | None) -> list[date]:
        """Return ``[day]``, raising if it was not scraped. If ``day`` is None, use the latest scraped day, if any."""
        if day and day not in self.days():
            raise MissingSnapshotError(f"There is no raw snapshot for {day}")
        return [day] if day else self.days()[-1:]

    def ingest(
        self,
        pages: LandedTable | PageFolder,
        channel_aliases: DataFrame,
        days: Iterable[date] | None = None,
        repair: bool = False,
    ) -> None:
        """Ingest ``pages`` for ``days`` (all by default). Pages of days that already have listings are not read."""
        actions = [
            table.remember
            for table in (self._given, pages)
            if isinstance(table, LandedTable)
        ]
        if pending := sorted(
            set(pages.days() if days is None else days).difference(self.days())
        ):
            actions.append(
                lambda: ingest_days(
                    self._store, pages.read(pending), channel_aliases, pending, repair
                )
            )
        run_concurrently(self._store.spark, *actions)

    def remember(self) -> None:
        """Persist which days the input table's new files contain. ``ingest`` does this automatically."""
        self._given.remember()

    def listings(self, days: Iterable[date]) -> DataFrame:
        """Return the raw listings for ``days``.

        ``seq`` is only compared within a day, so deriving it for ingested days requires sorting only the pages.
        """
        days = set(days)
        page_key = ["snapshot_date", "page_id"]
        input_listings = self._given.read(days).drop("landed_at")
        if not (
            stored_days := days.difference(self.given_days())
            & self._store[RAW_SNAPSHOTS].partitions().keys()
        ):
            return input_listings
        ingested = self._store[RAW_SNAPSHOTS].read(stored_days)
        pages = with_row_number(
            ingested.select(*page_key).distinct(), page_key[:1], page_key[1:], "page_no"
        )
        numbered = join_on(ingested, pages, page_key, "left").withColumn(
            "seq", F.expr("shiftleft(page_no, 31) + item_no")
        )
        return input_listings.union(numbered.select(*input_listings.columns))


def build_page_manifest(
    channel_aliases: DataFrame,
    pages: DataFrame,
    days: Sequence[date],
    base_url: str = GUIDE_URL,
) -> DataFrame:
    """Return one row per listed channel and day, with its URL, landed page count and latest page ID, if any."""
    page_stats = pages.groupBy("snapshot_date", "channel").agg(
        F.count("*").alias("pages"),
        F.expr("max(struct(fetched_at, page_id)).page_id AS last_page_id"),
    )
    expected_pages = get_listed_channels(channel_aliases).select(
        explode_days(days).alias("snapshot_date"),
        "channel",
        guide_url(F.col("channel"), base_url).alias("url"),
    )
    return expected_pages.join(page_stats, ["snapshot_date", "channel"], "left").fillna(
        {"pages": 0}
    )


def channel_page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page manifest for every channel and day, flagging the days that are pending ingestion."""
    inputs = InputTables(spark, data_dir)
    pages = inputs["guide_pages"]
    is_pending = F.col("snapshot_date").isin(
        get_pending_days(pages, inputs["raw_listings"])
    )
    return build_page_manifest(
        inputs["channel_aliases"], pages, scrape_days(pages)
    ).withColumn("pending", is_pending)


def extract_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item under a date heading in the guide pages, with its heading and text tokens."""
    return extract_items(
        InputTables(spark, data_dir).spread("guide_pages").select("page_id", "html")
    )


def ingest_guide_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the pending days' pages and return the stored raw listings."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    raw_source, pages = run_concurrently(
        spark,
        lambda: RawListingSource(store, inputs),
        lambda: LandedTable(store, inputs, "guide_pages"),
    )
    raw_source.ingest(pages, inputs["channel_aliases"])
    return store[RAW_SNAPSHOTS].read().drop("encoding")
