"""Data quality reports for scraped pages, daily volumes and archived files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.dates import date_range, explode_days, snapshot_label
from airledger.functions.markup import MIN_TOKENS, extract_page_items
from airledger.operators.joins import join_on
from airledger.plans.delta import WINDOW_DAYS
from airledger.session import use_small_batches
from airledger.sources.archive import filter_snapshot_files, parse_archived_broadcasts
from airledger.sources.inputs import InputTables, get_latest_snapshot_date, scrape_days
from airledger.sources.scratch import materialize

# A day's volume is compared with the median of the scrapes in the week before, if there were enough of them.
BASELINE_DAYS = 7
MIN_BASELINE_SCRAPES = 3
LOW_VOLUME_RATIO = 0.5


def classify_page_health(pages: DataFrame) -> DataFrame:
    """Return each page's item counts and ``health``: no_html, truncated, no_listings, stale, duplicate or ok.

    Pages are compared by SHA-256 hash, so the HTML itself is never shuffled.
    """
    use_small_batches(pages.sparkSession)
    page_stats = materialize(
        pages.withColumn("items", extract_page_items(F.col("html")))
        .withColumn(
            "whole_items",
            F.expr(f"filter(items, item -> size(item.tokens) >= {MIN_TOKENS})"),
        )
        .selectExpr(
            *("page_id", "snapshot_date", "channel"),
            "bigint(size(items)) AS item_count",
            "bigint(size(whole_items)) AS listings",
            "bigint(size(filter(whole_items, item -> item.date_text IS NULL))) AS undated",
            "IF(nvl(html, '') = '', 'no_html', IF(html RLIKE '(?i)</html>', NULL, 'truncated')) AS damage",
            "sha2(html, 256) AS digest",
        )
    )
    first_occurrences = page_stats.groupBy("digest", "channel").agg(
        F.min(F.struct("snapshot_date", "page_id")).alias("original")
    )
    health_sql = """
        CASE
            WHEN damage IS NOT NULL THEN damage
            WHEN listings = 0 THEN 'no_listings'
            WHEN original.snapshot_date < snapshot_date THEN 'stale'
            WHEN original.page_id < page_id THEN 'duplicate'
            ELSE 'ok'
        END
    """
    return (
        join_on(page_stats, first_occurrences, ["digest", "channel"])
        .withColumn("health", F.expr(health_sql))
        .drop("damage", "digest", "original")
    )


def detect_volume_drops(listings: DataFrame, end_date: date) -> DataFrame:
    """Find the days up to ``end_date`` when a channel's scrape is ``missing`` or ``low`` relative to its baseline."""
    counts = listings.groupBy("channel", "snapshot_date").agg(
        F.count("*").alias("scraped")
    )
    channel_window = Window.partitionBy("channel").orderBy(F.unix_date("snapshot_date"))
    fill_until = F.coalesce(
        F.lead("snapshot_date").over(channel_window) - 1, F.lit(end_date)
    )
    # Fill the date gaps after each scrape with zero counts.
    daily_counts = (
        counts.withColumn("until", fill_until)
        .selectExpr(
            "*", "explode(sequence(0, datediff(until, snapshot_date))) AS later"
        )
        .selectExpr(
            "channel",
            "snapshot_date + later AS snapshot_date",
            "IF(later = 0, scraped, 0) AS listings",
        )
    )
    recent_counts = F.sort_array(
        F.collect_list(F.expr("nullif(listings, 0)")).over(
            channel_window.rangeBetween(-BASELINE_DAYS, -1)
        )
    )
    return (
        daily_counts.withColumn("recent", recent_counts)
        .withColumn("base_days", F.size("recent"))
        .withColumn(
            "baseline",
            F.expr(
                "(get(recent, int((base_days - 1) / 2)) + get(recent, int(base_days / 2))) / 2"
            ),
        )
        .filter(
            f"base_days >= {MIN_BASELINE_SCRAPES} AND listings < baseline * {LOW_VOLUME_RATIO}"
        )
        .selectExpr(
            *daily_counts.columns,
            "baseline",
            "base_days",
            "IF(listings = 0, 'missing', 'low') AS alert",
        )
    )


def get_window_file_status(files: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Summarize the present, empty and missing files in the window for each desk, group and run date."""
    folder_key = ["desk", "grp"]
    row_counts_by_day = (
        parse_archived_broadcasts(files)
        .selectExpr(*folder_key, "snapshot_date", "1 AS good_rows")
        .union(
            filter_snapshot_files(files).selectExpr(*folder_key, "snapshot_date", "0")
        )
        .groupBy(*folder_key, "snapshot_date")
        .agg(F.sum("good_rows").alias("good_rows"))
        .groupBy(*folder_key)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("snapshot_date", "good_rows"))
            ).alias("rows_on")
        )
    )
    return (
        row_counts_by_day.withColumn("run_date", explode_days(run_dates))
        .withColumn(
            "days",
            F.expr(
                f"transform(sequence(0, {WINDOW_DAYS - 1}), back -> run_date - back)"
            ),
        )
        .withColumn(
            "found", F.expr("array_compact(transform(days, day -> rows_on[day]))")
        )
        .withColumn(
            "missing_labels",
            F.transform(F.array_except("days", F.map_keys("rows_on")), snapshot_label),
        )
        .selectExpr(
            *(*folder_key, "run_date"),
            "size(found) AS files_found",
            "size(filter(found, n -> n = 0)) AS empty_files",
            "aggregate(found, 0L, (total, n) -> total + n) AS window_rows",
            "missing_labels",
            "size(missing_labels) = 0 AS strict_ok",
        )
    )


def page_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed page to detect outages, layout changes, truncated downloads and stale caches."""
    return classify_page_health(InputTables(spark, data_dir).spread("guide_pages"))


def scrape_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the channels and days whose scrape is missing or below half the previous week's median volume."""
    listings = InputTables(spark, data_dir)["raw_listings"]
    return detect_volume_drops(listings, get_latest_snapshot_date(listings))


def snapshot_window_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the three daily files required by each archived run were present, empty or missing."""
    inputs = InputTables(spark, data_dir)
    run_dates = date_range(scrape_days(filter_snapshot_files(inputs["snapshot_files"])))
    return get_window_file_status(inputs.spread("snapshot_files"), run_dates)
