"""Scrape yield per guide channel: the links it supplies, and how many are exclusive to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.operators.lookups import get_live_fixtures, look_up
from airledger.plans.ingest import get_listed_channels
from airledger.plans.resolve import candidates
from airledger.schemas import FIXTURE_KEY, LINK
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize


def get_links_by_guide_channel(
    listings: DataFrame,
    aliases: Aliases,
    responses: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Return the links from upcoming listings per ``guide_channel``, each with its latest snapshot date."""
    broadcasts = (
        candidates(
            listings.withColumn("guide_channel", F.col("channel")), aliases, year
        )
        .filter("air_date >= snapshot_date")
        .groupBy("guide_channel", "channel", *FIXTURE_KEY)
        .agg(F.max("snapshot_date").alias("last_yield"))
    )
    grouped_links = look_up(broadcasts, get_live_fixtures(responses)).groupBy(
        "guide_channel", *LINK
    )
    return grouped_links.agg(F.max("last_yield").alias("last_yield"))


def _count_exclusive_keys(
    channel_links: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Count the keys exclusive to each guide channel. Min and max allow partial aggregation, even for hot keys."""
    channel_bounds = channel_links.groupBy(*key).agg(
        F.min("guide_channel").alias("guide_channel"),
        F.max("guide_channel").alias("last_supplier"),
    )
    return (
        channel_bounds.filter("guide_channel = last_supplier")
        .groupBy("guide_channel")
        .agg(F.count("*").alias(output_col))
    )


def compute_scrape_yield(
    channel_links: DataFrame, listings: DataFrame, channel_aliases: DataFrame
) -> DataFrame:
    """Return yield metrics for every listed channel, with zeros if it was never scraped or supplies no links."""
    listings_by_channel = listings.groupBy(F.col("channel").alias("guide_channel"))
    metric_dfs = (
        listings_by_channel.agg(F.count_distinct("snapshot_date").alias("scrape_days")),
        channel_links.groupBy("guide_channel").agg(
            F.count("*").alias("links"), F.max("last_yield").alias("last_yield")
        ),
        _count_exclusive_keys(channel_links, LINK, "sole_links"),
        _count_exclusive_keys(channel_links, ["fixture_id"], "sole_fixtures"),
    )
    channels = get_listed_channels(channel_aliases).toDF("guide_channel")
    for metric_df in metric_dfs:
        channels = channels.join(metric_df, "guide_channel", "left")
    count_cols = ("scrape_days", "links", "sole_links", "sole_fixtures")
    return channels.select("guide_channel", *count_cols, "last_yield").fillna(
        0, count_cols
    )


def channel_scrape_yield(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report how many links and fixtures would be lost by dropping any one guide channel from the daily scrape."""
    inputs = InputTables(spark, data_dir)
    channel_links = materialize(
        get_links_by_guide_channel(
            inputs.listings(), inputs.aliases(), inputs["lookup_responses"], year
        )
    )
    return compute_scrape_yield(
        channel_links, inputs["raw_listings"], inputs["channel_aliases"]
    )
