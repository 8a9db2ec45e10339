"""Reports on listing resolution: kept and rejected rows, recoverable names and untracked competitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR, explode_days
from airledger.functions.names import accepts_sport, fold_name, sides
from airledger.operators.aliases import (
    Aliases,
    translate,
    find_untracked_listings,
    get_valid_aliases,
)
from airledger.operators.dedup import keep_first
from airledger.operators.joins import join_on
from airledger.operators.projection import compute_once
from airledger.plans.resolve import diagnose_listings, resolve_dates
from airledger.sources.inputs import InputTables, scrape_days
from airledger.sources.scratch import materialize


def compute_resolution_funnel(
    listings: DataFrame,
    aliases: Aliases,
    days: Sequence[date],
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Count routed listings, rejected listings, candidates and kept rows for every group and each of ``days``."""
    key = ["grp", "snapshot_date"]
    input_counts = (
        diagnose_listings(listings, aliases, year)
        .groupBy(*key)
        .agg(
            F.count("*").alias("routed"),
            F.count("reason").alias("rejected"),
            F.sum("fan_out").alias("candidates"),
            F.max("fan_out").alias("max_fan_out"),
            F.expr("count_if(reason = 'bad_date') = 0 AS strict_ok"),
        )
    )
    output_counts = (
        resolve_dates(listings, aliases, year)
        .groupBy(*key)
        .agg(F.count("*").alias("kept"), F.expr("count_if(comp IS NULL) AS null_comp"))
    )
    date_spine = (
        aliases.comps.select("grp")
        .distinct()
        .withColumn("snapshot_date", explode_days(days))
    )
    counts = (
        date_spine.join(input_counts, key, "left")
        .join(output_counts, key, "left")
        .fillna(0)
        .fillna(True)
    )
    return counts.select(
        *key,
        "routed",
        "rejected",
        "candidates",
        "max_fan_out",
        "kept",
        "null_comp",
        "strict_ok"
    )


def recover_folded_names(diagnosed: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Recover listings rejected for an unknown team if both teams match after normalizing spaces, case and accents."""
    normalized_aliases = compute_once(
        get_valid_aliases(team_aliases), folded=fold_name(F.col("source_name"))
    )
    normalized_aliases = materialize(
        normalized_aliases.selectExpr(
            "grp", "folded AS source_name", "target_name"
        ).distinct()
    )
    df = compute_once(
        diagnosed.filter("reason IN ('unknown_home', 'unknown_away')"),
        home=fold_name(F.col("home_name")),
        away=fold_name(F.col("away_name")),
    )
    df = translate(
        translate(df, normalized_aliases, "home", into="home"),
        normalized_aliases,
        "away",
        into="away",
    )
    return df.select(
        "grp", "seq", "snapshot_date", "home_name", "away_name", "home", "away"
    )


def suggest_groups(listings: DataFrame, aliases: Aliases) -> DataFrame:
    """For each untracked competition, suggest the group with aliases for both teams in the most listings."""
    key = ["sport", "comp"]
    matches = find_untracked_listings(
        listings.filter("sport IS NOT NULL AND comp IS NOT NULL"), aliases.comps
    )
    matches = compute_once(matches, **sides(F.col("teams"))).filter(
        "away_name IS NOT NULL"
    )
    matches = materialize(
        matches.groupBy(*key, "channel", "home_name", "away_name").agg(
            F.count("*").alias("listings")
        )
    )
    totals = matches.groupBy(*key).agg(
        F.sum("listings").alias("listings"),
        F.count_distinct("channel").alias("channels"),
    )

    known_names = (
        get_valid_aliases(aliases.teams).select("grp", "source_name").distinct()
    )
    group_scores = (
        matches.join(
            known_names.withColumnRenamed("source_name", "home_name"), "home_name"
        )
        .filter(accepts_sport(F.col("grp"), F.col("sport")))
        .transform(
            join_on,
            known_names.withColumnRenamed("source_name", "away_name"),
            ["grp", "away_name"],
        )
        .groupBy(*key, "grp")
        .agg((-F.sum("listings")).alias("rank"))
    )
    best_groups = keep_first(group_scores, key, ["rank", "grp"]).selectExpr(
        *key, "grp AS best_grp", "-rank AS known_listings"
    )
    return totals.join(best_groups, key, "left").fillna({"known_listings": 0})


def resolution_funnel(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report daily counts per group, from routed listings to kept broadcasts, and whether a strict run would pass."""
    inputs = InputTables(spark, data_dir)
    return compute_resolution_funnel(
        inputs.listings(), inputs.aliases(), scrape_days(inputs["raw_listings"]), year
    )


def lenient_name_recovery(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report listings rejected only for spacing, case or accents in a team name, with their canonical teams."""
    inputs = InputTables(spark, data_dir)
    return recover_folded_names(
        diagnose_listings(inputs.listings(), inputs.aliases(), year),
        inputs["team_aliases"],
    )


def untracked_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report untracked competitions with their volume and the group whose aliases best cover their teams."""
    inputs = InputTables(spark, data_dir)
    return suggest_groups(inputs["raw_listings"], inputs.aliases())
