"""Reports on the resolved schedule, by fixture and by channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR, start_time, whole_minutes
from airledger.operators.joins import deal_out, join_on
from airledger.operators.projection import compute_once
from airledger.operators.ranking import top_n_per_group
from airledger.operators.set_cover import greedy_cover
from airledger.plans.resolve import resolve, resolve_dates
from airledger.schemas import BROADCAST_KEY, FIXTURE_KEY
from airledger.sources.inputs import InputTables, get_latest_snapshot_date, scrape_days

TOP_FIXTURES = 5

# Two fixtures on one channel clash if they start less than this many minutes apart.
CLASH_MINUTES = 60

# Size of the time buckets used for clash detection, as a multiple of the clash threshold.
_GAPS_PER_TIME_BUCKET = 6


def build_fixture_guide(snapshot: DataFrame) -> DataFrame:
    """Return one row per fixture across all groups, with its channels and its earliest and latest start times."""
    return (
        snapshot.withColumn("air_at", start_time(F.col("air_date"), F.col("time_text")))
        .groupBy(*FIXTURE_KEY)
        .agg(
            F.sort_array(F.collect_set("channel")).alias("channels"),
            F.sort_array(F.collect_set("grp")).alias("grps"),
            F.min("air_at").alias("first_start"),
            F.max("air_at").alias("last_start"),
        )
        .selectExpr(
            *FIXTURE_KEY,
            "channels",
            "bigint(size(channels)) AS channel_count",
            "grps",
            "first_start",
            "last_start",
        )
    )


def rank_fixtures_by_reach(
    snapshots: DataFrame, limit: int = TOP_FIXTURES
) -> DataFrame:
    """Return the top fixtures by channel count per group and air date, with their share of that day's channels."""
    day_key = ["grp", "air_date"]
    broadcasts = snapshots.select(*BROADCAST_KEY).distinct()
    fixtures = broadcasts.groupBy("grp", *FIXTURE_KEY).agg(
        F.count("*").alias("channels")
    )
    totals = broadcasts.groupBy(*day_key).agg(
        F.count_distinct("channel").alias("all_channels")
    )
    top_fixtures = top_n_per_group(
        fixtures,
        day_key,
        [F.desc("channels"), F.asc_nulls_last("comp"), "home", "away"],
        limit,
        "place",
    )
    return join_on(top_fixtures, totals, day_key).selectExpr(
        *day_key,
        "place",
        "comp",
        "home",
        "away",
        "channels",
        "channels / all_channels AS reach_share",
    )


def find_slot_clashes(
    snapshots: DataFrame, within_minutes: int = CLASH_MINUTES
) -> DataFrame:
    """Find slots that start close to another slot on the same channel whose home and away teams both differ.

    A streaming channel can have very many concurrent slots, so they are counted per minute to avoid a self-join.
    Clash counts use inclusion-exclusion: all slots, minus same home team, minus same away team, plus both the same.

    All four counts share one shuffle, which partitions by snapshot date, channel and a time bucket of a few hours.
    Slots near a bucket boundary are replicated into the adjacent bucket.
    """
    feed_key = ["snapshot_date", "channel"]
    max_offset = within_minutes - 1
    bucket_minutes = _GAPS_PER_TIME_BUCKET * within_minutes
    air_at = start_time(F.col("air_date"), F.col("time_text"))
    buckets = F.sequence(
        *(
            F.floor((F.col("minute") + offset) / bucket_minutes)
            for offset in (-max_offset, max_offset)
        )
    )
    slots = (
        compute_once(snapshots, air_at=air_at)
        .select(*feed_key, "home", "away", "air_at")
        .withColumn(
            "minute",
            whole_minutes(
                F.col("snapshot_date").cast("timestamp_ntz"), F.col("air_at")
            ),
        )
        .withColumn("stretch", F.explode_outer(buckets))
    )

    def add_nearby_counts(
        df: DataFrame, team_cols: list[str], output_col: str
    ) -> DataFrame:
        time_window = Window.partitionBy(
            *reversed(feed_key), "stretch", *team_cols
        ).orderBy("minute")
        nearby_window = time_window.rangeBetween(-max_offset, max_offset)
        is_first = F.row_number().over(time_window) == F.rank().over(time_window)
        df = df.withColumns(
            {
                "slots": F.count("*").over(time_window.rangeBetween(0, 0)),
                "is_first": is_first,
            }
        )
        # The map has one entry per minute, regardless of the number of slots.
        entries = F.collect_list(
            F.when(F.col("is_first"), F.struct("minute", "slots"))
        ).over(nearby_window)
        total = F.count("*").over(nearby_window)
        by_minute = F.map_from_entries(entries)
        summary = F.struct(
            total.alias("total"),
            "slots",
            F.when(total > F.col("slots"), by_minute).alias("by_minute"),
        )
        return df.withColumn(output_col, summary).drop("slots", "is_first")

    df = deal_out(slots, *feed_key, "stretch").distinct()
    groupings = {
        "same_both": ["home", "away"],
        "same_home": ["home"],
        "same_away": ["away"],
        "everything": [],
    }
    for output_col, team_cols in groupings.items():
        df = add_nearby_counts(df, team_cols, output_col)

    def build_clash_count_sql(field: str) -> str:
        return f"everything.{field} - nvl(same_home.{field}, 0) - nvl(same_away.{field}, 0) + nvl(same_both.{field}, 0)"

    other_minutes = f"filter(map_keys(everything.by_minute), at -> at != minute AND {build_clash_count_sql('by_minute[at]')} > 0)"
    nearest_minutes = f"IF({build_clash_count_sql('slots')} > 0, 0, array_min(transform({other_minutes}, at -> abs(at - minute))))"
    clashes = df.filter(f"stretch <=> floor(minute / {bucket_minutes})").selectExpr(
        *feed_key,
        "home",
        "away",
        "air_at",
        f"{build_clash_count_sql('total')} AS clashes",
        f"int({nearest_minutes}) AS nearest_minutes",
    )
    return clashes.filter("clashes > 0")


def compute_channel_cover(snapshots: DataFrame) -> DataFrame:
    """Select channels that cover all fixtures of each group and competition, using greedy set cover."""
    memberships = snapshots.filter("comp IS NOT NULL").selectExpr(
        "struct(grp, comp) AS problem",
        "channel AS owner",
        "struct(air_date, home, away) AS item",
    )
    return greedy_cover(memberships).selectExpr(
        "problem.*", "pick_no", "owner AS channel", "gained", "remaining"
    )


def where_to_watch(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the upcoming fixtures in the latest scrape, each with all the channels that broadcast it."""
    inputs = InputTables(spark, data_dir)
    listings = inputs.listings().filter(
        F.col("snapshot_date") == get_latest_snapshot_date(inputs["raw_listings"])
    )
    return build_fixture_guide(
        resolve(listings, inputs.aliases(), year).filter("air_date >= snapshot_date")
    )


def top_fixtures_by_reach(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the five most widely broadcast fixtures per group and air date."""
    inputs = InputTables(spark, data_dir)
    return rank_fixtures_by_reach(
        resolve_dates(inputs.listings(), inputs.aliases(), year)
    )


def channel_slot_clashes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report different fixtures with close start times on one channel, a sign of merged feeds or wrong aliases."""
    inputs = InputTables(spark, data_dir)
    return find_slot_clashes(
        resolve(
            inputs.listings(),
            inputs.aliases(),
            year,
            days=scrape_days(inputs["raw_listings"]),
        )
    )


def competition_channel_cover(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report a small set of channels per competition that covers all of its listed fixtures."""
    inputs = InputTables(spark, data_dir)
    return compute_channel_cover(
        resolve_dates(inputs.listings(), inputs.aliases(), year)
    )
