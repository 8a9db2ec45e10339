"""Data quality reports for the manually maintained alias tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.keys import lookup_key
from airledger.operators.aliases import Aliases, route_to_groups, get_valid_aliases
from airledger.operators.joins import join_on
from airledger.operators.lookups import get_found_keys
from airledger.plans.resolve import resolve_dates
from airledger.schemas import ALIAS_COLUMNS, FIXTURE_KEY
from airledger.sources.archive import parse_archived_broadcasts
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize

_NAME_KEY = ["kind", "grp", "name"]

# Patterns that detect malformed names. Mojibake is UTF-8 text that was decoded as Latin-1.
_DEFECT_PATTERNS = {
    "outer_space": r"\A | \z",
    "double_space": "  ",
    "mojibake": r"[\xC2-\xDF][\x80-\xBF]",
}


def reconcile(listings: DataFrame, aliases: Aliases) -> DataFrame:
    """Classify every name in the listings or alias tables as ``matched``, ``unmatched`` or ``unused``."""
    routed_names_sql = """
        inline(IF(away_name IS NULL,
            array(struct('comp' AS kind, comp AS name)),
            array(struct('comp' AS kind, comp AS name),
                  struct('team' AS kind, home_name AS name),
                  struct('team' AS kind, away_name AS name))))
    """
    usage_counts = (
        listings.selectExpr(
            "string(NULL) AS grp", "'channel' AS kind", "channel AS name"
        )
        .union(
            route_to_groups(listings, aliases.comps).selectExpr("grp", routed_names_sql)
        )
        .groupBy(*_NAME_KEY)
        .agg(F.count("*").alias("uses"))
    )
    alias_counts = (
        aliases.rows()
        .withColumnRenamed("source_name", "name")
        .filter("name IS NOT NULL")
        .groupBy(*_NAME_KEY)
        .agg(
            F.count("*").alias("alias_rows"),
            F.count_distinct("target_name").alias("targets"),
        )
    )
    # Union and aggregate to emulate a null-safe full outer join, since channels have a null group.
    grouped = (
        usage_counts.unionByName(alias_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy(*_NAME_KEY)
    )
    counts = grouped.agg(
        *(F.sum(column).alias(column) for column in ("uses", "alias_rows", "targets"))
    )
    return counts.withColumn(
        "state",
        F.expr("IF(alias_rows = 0, 'unmatched', IF(uses = 0, 'unused', 'matched'))"),
    )


def lint(aliases: Aliases) -> DataFrame:
    """Return one row per distinct alias and detected ``issue``, with the alias's row count in ``copies``."""
    source_key = ["kind", "grp", "source_name"]
    distinct_aliases = (
        aliases.rows().groupBy(*ALIAS_COLUMNS).agg(F.count("*").alias("copies"))
    )
    target_counts = distinct_aliases.groupBy(*source_key).agg(
        F.count("target_name").alias("targets")
    )
    team_counts = aliases.teams.groupBy("grp").agg(F.count("*").alias("team_rows"))
    checks = {
        "null_source": F.isnull("source_name"),
        "null_target": F.isnull("target_name"),
        "repeated": F.expr("copies > 1"),
        "ambiguous": F.expr("source_name IS NOT NULL AND targets > 1"),
        **{
            issue: F.col("source_name").rlike(pattern)
            | F.col("target_name").rlike(pattern)
            for issue, pattern in _DEFECT_PATTERNS.items()
        },
        "no_teams": F.expr("kind = 'comp' AND team_rows IS NULL"),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    aliases_with_counts = join_on(
        join_on(distinct_aliases, target_counts, source_key),
        team_counts,
        ["grp"],
        "left",
    )
    return aliases_with_counts.select(
        *ALIAS_COLUMNS, F.explode(issues).alias("issue"), "copies"
    )


def find_drifted_names(archived: DataFrame, aliases: Aliases) -> DataFrame:
    """Return the canonical names in archived rows that are no longer the target of any alias."""
    unpivot_sql = "stack(4, 'channel', NULL, channel, 'comp', grp, comp, 'team', grp, home, 'team', grp, away)"
    current_targets = (
        aliases.rows().selectExpr("kind", "grp", "target_name AS name").distinct()
    )
    counts_per_file = (
        archived.selectExpr(
            "file_path", "snapshot_date", f"{unpivot_sql} AS (kind, grp, name)"
        )
        .filter("name IS NOT NULL")
        .transform(join_on, current_targets, _NAME_KEY, "left_anti")
        .groupBy(*_NAME_KEY, "file_path", "snapshot_date")
        .agg(F.count("*").alias("mentions"))
    )
    return counts_per_file.groupBy(*_NAME_KEY).agg(
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("files"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def target_hit_rates(
    snapshots: DataFrame, team_aliases: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the attempted and successful fixture lookups for each target of an ambiguous team alias.

    A target is ``dead`` if all of its lookups fail while another target of the same source name is ``confirmed``.
    """
    source_key = ["grp", "source_name"]
    lookup_counts = (
        snapshots.select("grp", *FIXTURE_KEY)
        .distinct()
        .select(
            "grp",
            F.explode(F.array("home", "away")).alias("target_name"),
            lookup_key().alias("lookup_key"),
        )
        .distinct()
        .join(get_found_keys(responses), "lookup_key", "left")
        .groupBy("grp", "target_name")
        .agg(F.count("*").alias("keys_tried"), F.count("found").alias("keys_found"))
    )
    target_stats = materialize(
        join_on(
            get_valid_aliases(team_aliases),
            lookup_counts,
            ["grp", "target_name"],
            "left",
        ).fillna(0)
    )
    source_stats = target_stats.groupBy(*source_key).agg(
        F.count("*").alias("targets"), F.max("keys_found").alias("best")
    )
    verdict_sql = "CASE WHEN keys_found > 0 THEN 'confirmed' WHEN keys_tried > 0 AND best > 0 THEN 'dead' ELSE 'unknown' END"
    return join_on(
        target_stats, source_stats.filter("targets > 1"), source_key
    ).selectExpr(*target_stats.columns, f"{verdict_sql} AS verdict")


def reconcile_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the names used in listings with those defined in the alias tables."""
    inputs = InputTables(spark, data_dir)
    return reconcile(inputs.listings(), inputs.aliases())


def lint_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the alias tables for nulls, duplicates, ambiguous mappings, extra whitespace and encoding errors."""
    return lint(InputTables(spark, data_dir).aliases())


def alias_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the names in archived snapshots that the current alias tables no longer produce."""
    inputs = InputTables(spark, data_dir)
    return find_drifted_names(
        parse_archived_broadcasts(inputs.spread("snapshot_files")), inputs.aliases()
    )


def alias_target_hit_rates(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report which targets of ambiguous team aliases match fixtures and which only cause failed lookups."""
    inputs = InputTables(spark, data_dir)
    snapshots = resolve_dates(inputs.listings(), inputs.aliases(), year)
    return target_hit_rates(
        snapshots, inputs["team_aliases"], inputs["lookup_responses"]
    )
