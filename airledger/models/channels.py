"""Channel models: recommend channels for a fixture, and cluster channels by their mix of sports."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.models.scoring import compute_true_rate
from airledger.operators.clustering import k_means
from airledger.operators.joins import join_on
from airledger.operators.ranking import top_n_per_group
from airledger.plans.resolve import resolve_dates
from airledger.schemas import FIXTURE_KEY
from airledger.sources.inputs import InputTables, get_latest_snapshot_date
from airledger.sources.scratch import materialize
from airledger.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

NUM_RECOMMENDATIONS = 5
NUM_SEGMENTS = 8

SEGMENT_MEANS = TableSpec(
    "segment_means", "segment int, channels bigint, sport string, mean_share double"
)


def _explode_traits(fixtures: DataFrame) -> DataFrame:
    traits = "array_compact(array_distinct(array(concat('comp ', comp), concat('team ', home), concat('team ', away))))"
    return fixtures.selectExpr("*", f"explode({traits}) AS trait")


def recommend_channels(
    history: DataFrame, fixtures: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each fixture's most likely channels, ranked by ``choice``, given the distinct broadcasts in ``history``.

    A channel's score is the largest share of past fixtures it broadcast for any of the fixture's traits (competition
    or either team). The channels with the most broadcasts fill any remaining ranks. Because the score is a maximum,
    each of a fixture's top channels is also a top channel for one of its traits, which avoids a cross join.
    """
    broadcast_counts = (
        _explode_traits(history)
        .groupBy("trait", "channel")
        .agg(F.count("*").alias("shown"))
    )
    fixture_counts = (
        _explode_traits(history.select(*FIXTURE_KEY).distinct())
        .groupBy("trait")
        .agg(F.count("*").alias("played"))
    )
    shares = join_on(broadcast_counts, fixture_counts, ["trait"]).selectExpr(
        "trait", "channel", "shown / (played + 1) AS score"
    )
    top_per_trait = top_n_per_group(
        shares, ["trait"], [F.desc("score"), "channel"], top_n, "choice"
    ).drop("choice")

    top_overall = (
        history.groupBy("channel")
        .count()
        .orderBy(F.desc("count"), "channel")
        .limit(top_n)
        .collect()
    )
    fallbacks = F.posexplode(
        F.lit([row.channel for row in top_overall]).cast("array<string>")
    ).alias("rank", "channel")
    candidates = (
        join_on(_explode_traits(fixtures), top_per_trait, ["trait"])
        .drop("trait")
        .unionByName(
            fixtures.select("*", fallbacks).selectExpr(
                *FIXTURE_KEY, "channel", "-rank AS score"
            )
        )
        .groupBy(*FIXTURE_KEY, "channel")
        .agg(F.max("score").alias("score"))
    )
    return top_n_per_group(
        candidates, FIXTURE_KEY, [F.desc("score"), "channel"], top_n, "choice"
    ).select(*FIXTURE_KEY, "choice", "channel")


def evaluate_recommendations(snapshots: DataFrame, today: date) -> DataFrame:
    """Recommend channels for fixtures from ``today`` on using earlier ones, and flag whether each is ``listed``."""
    broadcasts = materialize(
        snapshots.filter("air_date >= snapshot_date")
        .select(*FIXTURE_KEY, "channel")
        .distinct()
    )
    history = broadcasts.filter(F.col("air_date") < today)
    upcoming = broadcasts.filter(F.col("air_date") >= today)
    recommendations = recommend_channels(
        history, upcoming.select(*FIXTURE_KEY).distinct()
    )
    return join_on(
        recommendations,
        upcoming.withColumn("listed", F.lit(True)),
        [*FIXTURE_KEY, "channel"],
        "left",
    ).fillna({"listed": False})


def segment_profiles(
    listings: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each channel's ``share`` of listings per sport, with its ``listings`` count and k-means ``segment``."""
    counts = (
        listings.filter("sport IS NOT NULL")
        .groupBy("channel", F.lower("sport").alias("sport"))
        .count()
    )
    totals = counts.groupBy("channel").agg(F.sum("count").alias("listings"))
    shares = join_on(counts, totals, ["channel"]).selectExpr(
        "channel AS owner", "listings", "sport AS feature", "count / listings AS value"
    )
    return materialize(
        k_means(materialize(shares), num_segments).toDF(
            "channel", "listings", "sport", "share", "segment"
        )
    )


def segment_means(profiles: DataFrame) -> DataFrame:
    """Compute each segment's centroid as the ``mean_share`` of each sport, weighting channels equally."""
    sizes = profiles.groupBy("segment").agg(
        F.count_distinct("channel").alias("channels")
    )
    # Sum as decimals so the result doesn't depend on row order.
    sums = profiles.groupBy("segment", "sport").agg(
        F.expr("double(sum(CAST(share AS decimal(19, 18)))) AS total")
    )
    return join_on(sums, sizes, ["segment"]).selectExpr(
        "segment", "channels", "sport", "total / channels AS mean_share"
    )


def segment_distances(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each channel's Euclidean ``distance`` from its segment's centroid, keeping the profiles sparse."""

    def square_sql(expr: str) -> str:
        return f"CAST(pow({expr}, 2) AS decimal(26, 25))"

    squared_norms = centroids.groupBy("segment").agg(
        F.expr(f"sum({square_sql('mean_share')}) AS mean_squared")
    )
    corrections = (
        join_on(profiles, centroids, ["segment", "sport"])
        .groupBy("channel", "listings", "segment")
        .agg(
            F.expr(
                f"sum({square_sql('share - mean_share')} - {square_sql('mean_share')}) AS correction"
            )
        )
    )
    distance = "sqrt(greatest(mean_squared + correction, 0)) AS distance"
    return join_on(corrections, squared_norms, ["segment"]).selectExpr(
        "channel", "listings", "segment", distance
    )


def recommend_fixture_channels(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Recommend five channels per upcoming fixture. An unlisted channel may indicate a listing the scraper missed."""
    inputs = InputTables(spark, data_dir)
    snapshots = resolve_dates(inputs.listings(), inputs.aliases(), year)
    recommendations = materialize(
        evaluate_recommendations(
            snapshots, get_latest_snapshot_date(inputs["raw_listings"])
        )
    )
    hits = recommendations.groupBy(*FIXTURE_KEY).agg(F.bool_or("listed").alias("hit"))
    log.info(
        "Channel choices: a listed channel for a share of %s of %d fixtures",
        *compute_true_rate(hits, "hit"),
    )
    return recommendations


def cluster_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster channels into eight segments by their mix of sports, to plan which to scrape for which groups.

    Each segment's full centroid is stored and logged.
    """
    profiles = segment_profiles(InputTables(spark, data_dir)["raw_listings"])
    table = Store(spark, output_dir)[SEGMENT_MEANS]
    table.replace(segment_means(profiles))
    if log.isEnabledFor(logging.INFO):
        for row in (
            table.read()
            .orderBy("segment", F.desc("mean_share"), "sport")
            .toLocalIterator()
        ):
            log.info("Segment %d, %d channels: %s has a mean share of %.4f", *row)
    return segment_distances(profiles, table.read())
