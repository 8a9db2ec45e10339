"""Near-duplicate detection for simulcast channels and for competitions listed under several names."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.names import sides
from airledger.operators.joins import join_on
from airledger.operators.projection import compute_once
from airledger.operators.similar_sets import find_similar_groups, find_similar_pairs
from airledger.plans.resolve import with_air_times
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize

SIMULCAST_SIMILARITY = Fraction(4, 5)
MIN_SCHEDULE_ENTRIES = 10

ROSTER_SIMILARITY = Fraction(1, 2)
MIN_ROSTER_NAMES = 4


def _build_schedule_sets(timed_listings: DataFrame) -> DataFrame:
    entries = timed_listings.filter("teams IS NOT NULL AND air_at IS NOT NULL").select(
        "channel", "air_at", "teams"
    )
    return materialize(
        entries.distinct().selectExpr(
            "channel AS owner", "struct(air_at, teams) AS item"
        )
    )


def find_simulcast_pairs(
    timed_listings: DataFrame, threshold: Fraction = SIMULCAST_SIMILARITY
) -> DataFrame:
    """Return channel pairs whose sets of (start time, teams) meet the similarity threshold."""
    pairs = find_similar_pairs(
        _build_schedule_sets(timed_listings), threshold, MIN_SCHEDULE_ENTRIES
    )
    return pairs.withColumnsRenamed({"owner_a": "channel_a", "owner_b": "channel_b"})


def find_simulcast_networks(
    timed_listings: DataFrame, threshold: Fraction = SIMULCAST_SIMILARITY
) -> DataFrame:
    """Map each simulcast channel to its network's lead channel (most entries) and count the entries the lead lacks."""
    schedules = _build_schedule_sets(timed_listings)
    network_members = materialize(
        find_similar_groups(schedules, threshold, MIN_SCHEDULE_ENTRIES)
    )
    lead_channels = network_members.groupBy("component").agg(
        F.expr("min(struct(-size, owner)).owner AS lead_channel"),
        F.count("*").alias("network_size"),
    )
    lead_entries = schedules.selectExpr(
        "owner AS lead_channel", "item", "true AS on_lead"
    )
    return (
        schedules.join(join_on(network_members, lead_channels, ["component"]), "owner")
        .join(
            lead_entries.join(lead_channels, "lead_channel", "left_semi"),
            ["lead_channel", "item"],
            "left",
        )
        .groupBy(F.col("owner").alias("channel"), "lead_channel", "network_size")
        .agg(
            F.count("*").alias("schedule_size"),
            F.expr("count_if(on_lead IS NULL) AS extra_entries"),
        )
    )


def find_duplicate_competitions(
    listings: DataFrame, threshold: Fraction = ROSTER_SIMILARITY
) -> DataFrame:
    """Return pairs of competition names within a sport whose team sets meet the similarity threshold."""
    matchups = (
        listings.filter("sport IS NOT NULL AND comp IS NOT NULL")
        .select("sport", "comp", "teams")
        .distinct()
    )
    team_sets = (
        compute_once(matchups, **sides(F.col("teams")))
        .filter("away_name IS NOT NULL")
        .selectExpr("sport", "comp", "explode(array(home_name, away_name)) AS side")
        .selectExpr(
            "struct(comp, sport) AS owner",
            "struct(lower(trim(side)) AS name, sport) AS item",
        )
        .distinct()
    )
    pairs = find_similar_pairs(materialize(team_sets), threshold, MIN_ROSTER_NAMES)
    return pairs.selectExpr(
        "owner_a.sport",
        "owner_a.comp AS comp_a",
        "owner_b.comp AS comp_b",
        "similarity",
    )


def simulcast_channel_pairs(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report all pairs of guide channels with near-identical schedules, such as regional feeds of one network."""
    return find_simulcast_pairs(
        with_air_times(InputTables(spark, data_dir).listings(), year)
    )


def simulcast_networks(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Cluster channels into networks by schedule similarity and identify the feed to scrape first in each."""
    return find_simulcast_networks(
        with_air_times(InputTables(spark, data_dir).listings(), year)
    )


def approx_duplicate_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report guide competition names that are likely duplicates because they list mostly the same teams."""
    return find_duplicate_competitions(InputTables(spark, data_dir)["raw_listings"])
