"""Reconciliation reports across the schedule, fixture lookups and the link table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.keys import (
    EDIT_URL,
    SEARCH_URL,
    edit_url,
    lookup_key,
    search_url,
)
from airledger.operators.dedup import keep_first
from airledger.operators.joins import join_on
from airledger.operators.lookups import (
    NOT_FOUND,
    parse_latest_responses,
    get_latest_responses,
    get_live_fixtures,
    look_up,
    parse_responses,
)
from airledger.plans.delta import get_window_dates
from airledger.plans.links import find_missing_links
from airledger.plans.resolve import resolve_dates
from airledger.schemas import BROADCAST_KEY, FIXTURE_KEY, LINK
from airledger.sources.audit_log import parse_entries
from airledger.sources.inputs import InputTables, get_latest_snapshot_date
from airledger.sources.scratch import materialize


def find_links_to_review(
    snapshots: DataFrame, responses: DataFrame, links: DataFrame, as_of: date
) -> DataFrame:
    """Return links of upcoming broadcasts that are ``postponed``, or ``withdrawn`` from the ``as_of`` snapshot."""
    lookup_results = parse_latest_responses(responses).filter("fixture_id IS NOT NULL")
    link_summary = (
        look_up(snapshots.filter(F.col("air_date") >= as_of), lookup_results)
        .groupBy(*LINK)
        .agg(
            F.min("air_date").alias("air_date"),
            F.max("snapshot_date").alias("last_seen"),
            F.expr("bool_or(status = 'postponed') AS postponed"),
        )
    )
    reason = F.when(F.col("postponed"), "postponed").when(
        F.col("last_seen") < as_of, "withdrawn"
    )
    flagged = (
        link_summary.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("postponed")
    )
    return flagged.join(links.select(*LINK).distinct(), list(LINK))


def find_links_never_retried(
    snapshots: DataFrame,
    responses: DataFrame,
    links: DataFrame,
    as_of: date,
    base_url: str = EDIT_URL,
) -> DataFrame:
    """Return missing links for live upcoming broadcasts listed on ``as_of`` that the day's delta won't add."""
    broadcasts = (
        snapshots.filter(
            F.col("snapshot_date").isin(get_window_dates([as_of]))
            & (F.col("air_date") >= as_of)
        )
        .groupBy(*BROADCAST_KEY)
        .agg(
            (F.count("*") == 1).alias("in_delta"),
            (F.max("snapshot_date") == as_of).alias("is_listed"),
        )
    )
    detail_aggs = [
        F.expr(f"min({column}) FILTER (WHERE is_listed) AS {column}")
        for column in ("air_date", "grp", "lookup_key")
    ]
    candidate_links = (
        look_up(broadcasts, get_live_fixtures(responses))
        .groupBy(*LINK)
        .agg(*detail_aggs, F.bool_or("in_delta").alias("in_delta"))
    )
    expected_links = candidate_links.filter("grp IS NOT NULL AND NOT in_delta").drop(
        "in_delta"
    )
    return find_missing_links(expected_links, links).withColumn(
        "edit_url", edit_url(F.col("fixture_id"), base_url)
    )


def find_recoverable_lookups(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Return failed lookups that match a live fixture with home and away swapped or the date shifted by one day."""
    air_date = F.col("air_date")
    key_variants = {
        "exact": lookup_key(),
        "swapped": lookup_key(home="away", away="home"),
        "day_after": lookup_key(air_date=air_date + 1),
        "day_before": lookup_key(air_date=air_date - 1),
    }
    attempts = [
        F.struct(F.lit(name).alias("repair"), key.alias("lookup_key"))
        for name, key in key_variants.items()
    ]
    matches = (
        snapshots.filter("comp IS NOT NULL")
        .select(*FIXTURE_KEY)
        .distinct()
        .select("*", F.posexplode(F.array(*attempts)).alias("turn", "attempt"))
        .select(*FIXTURE_KEY, "turn", "attempt.*")
        .join(parse_latest_responses(responses), "lookup_key")
        .filter("status = 'live' OR (status = 'postponed' AND repair = 'exact')")
    )
    fallback_matches = keep_first(matches, FIXTURE_KEY, ["turn", "pos"]).filter(
        "repair != 'exact'"
    )
    return fallback_matches.selectExpr(
        "comp",
        "air_date",
        "home",
        "away",
        "repair",
        "lookup_key AS matched_key",
        "fixture_id",
    )


def find_lookups_to_retry(
    snapshots: DataFrame, responses: DataFrame, as_of: date, base_url: str = SEARCH_URL
) -> DataFrame:
    """Return the lookup keys to retry for upcoming fixtures listed on ``as_of``, with a channel count for each.

    The ``reason`` is ``never_asked``, ``bad_answer`` (an outage or exhausted quota), or ``not_found`` if fetched
    before ``as_of``, as the fixture may have been added since. Responses containing any fixture are not retried.
    """
    upcoming_lookups = (
        snapshots.filter(
            (F.col("snapshot_date") == as_of) & (F.col("air_date") >= as_of)
        )
        .groupBy(lookup_key().alias("lookup_key"))
        .agg(
            F.min("air_date").alias("air_date"),
            F.count_distinct("channel").alias("channels"),
        )
    )
    lookup_results = (
        parse_responses(get_latest_responses(responses), keep_empty=True)
        .groupBy("lookup_key", "fetched_at")
        .agg(
            F.expr("bool_or(status IN ('live', 'postponed')) AS has_fixture"),
            F.max("error_code").alias("error_code"),
        )
    )
    reason = (
        F.when(F.isnull("fetched_at"), "never_asked")
        .when(F.col("has_fixture"), None)
        .when(F.col("error_code") != NOT_FOUND, "bad_answer")
        .when(F.to_date("fetched_at") < as_of, "not_found")
    )
    return (
        upcoming_lookups.join(lookup_results, "lookup_key", "left")
        .select(*upcoming_lookups.columns, reason.alias("reason"), "fetched_at")
        .filter("reason IS NOT NULL")
        .withColumn("url", search_url(F.col("lookup_key"), base_url))
    )


def compute_link_coverage(
    snapshots: DataFrame, responses: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the distinct broadcasts that are found and linked, per competition, per group and overall."""
    found_fixtures = (
        parse_latest_responses(responses)
        .filter("status != 'error'")
        .select("lookup_key", "status", "fixture_id")
    )
    broadcasts = (
        look_up(snapshots.select(*BROADCAST_KEY).distinct(), found_fixtures, "left")
        .transform(
            join_on,
            links.select(*LINK).distinct().withColumn("is_link", F.lit(True)),
            LINK,
            "left",
        )
        .groupBy(*BROADCAST_KEY)
        .agg(
            F.expr("count(status) > 0 AS is_found"),
            F.expr("count(is_link) > 0 AS is_linked"),
        )
    )
    totals = (
        broadcasts.withColumn("fixture", F.struct(*FIXTURE_KEY))
        .rollup("grp", "comp")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'comp' WHEN 1 THEN 'group' ELSE 'all' END AS level"
            ),
            F.count("*").alias("broadcasts"),
            F.count_distinct("fixture").alias("fixtures"),
            F.count_distinct("channel").alias("channels"),
            F.count_if("is_found").alias("found"),
            F.count_if("is_linked").alias("linked"),
        )
    )
    return totals.selectExpr(
        "level", "* EXCEPT (level)", "try_divide(linked, found) AS linked_share"
    )


def find_recurring_errors(audit_entries: DataFrame) -> DataFrame:
    """Return teams with failed lookups on two or more days in the audit logs. Malformed entries are skipped."""
    team_entries = materialize(
        parse_entries(audit_entries.distinct()).selectExpr(
            "explode(array_distinct(array(home, away))) AS team",
            "channel",
            "logged_at",
            "error_code",
        )
    )
    error_filter_sql = "FILTER (WHERE error_code IS NOT NULL)"
    team_stats = team_entries.groupBy("team").agg(
        F.count("error_code").alias("errors"),
        F.expr("count_if(error_code IS NULL) AS additions"),
        F.expr(f"count(DISTINCT date(logged_at)) {error_filter_sql} AS error_days"),
        F.expr(f"count(DISTINCT channel) {error_filter_sql} AS error_channels"),
        F.expr(f"max(logged_at) {error_filter_sql} AS last_error_at"),
    )
    ranked_codes = (
        team_entries.filter("error_code IS NOT NULL")
        .groupBy("team", "error_code")
        .agg((-F.count("*")).alias("rank"))
    )
    top_codes = keep_first(ranked_codes, ["team"], ["rank", "error_code"]).selectExpr(
        "team", "error_code AS top_code"
    )
    return team_stats.filter("error_days >= 2").join(top_codes, "team")


def _build_snapshots(
    inputs: InputTables, year: int, snapshot_dates: list[date] | None = None
) -> DataFrame:
    listings = (
        inputs.listings().filter(F.col("snapshot_date").isin(snapshot_dates))
        if snapshot_dates
        else inputs.listings()
    )
    return resolve_dates(listings, inputs.aliases(), year)


def stale_links(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report published links to review because the fixture is postponed or the channel no longer lists it."""
    inputs = InputTables(spark, data_dir)
    as_of = get_latest_snapshot_date(inputs["raw_listings"])
    return find_links_to_review(
        _build_snapshots(inputs, year),
        inputs["lookup_responses"],
        inputs["broadcast_links"],
        as_of,
    )


def missing_links(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report still-listed broadcasts with no link. The delta will never emit them again, so each has an edit URL."""
    inputs = InputTables(spark, data_dir)
    as_of = get_latest_snapshot_date(inputs["raw_listings"])
    snapshots = _build_snapshots(inputs, year, get_window_dates([as_of]))
    return find_links_never_retried(
        snapshots, inputs["lookup_responses"], inputs["broadcast_links"], as_of
    )


def recover_failed_lookups(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report fixtures that the exact lookup misses because home and away are swapped or the date is off by a day."""
    inputs = InputTables(spark, data_dir)
    return find_recoverable_lookups(
        _build_snapshots(inputs, year), inputs["lookup_responses"]
    )


def lookup_retry_queue(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report fixture lookups to retry, since the delta requests each only once and responses can fail or go stale."""
    inputs = InputTables(spark, data_dir)
    as_of = get_latest_snapshot_date(inputs["raw_listings"])
    return find_lookups_to_retry(
        _build_snapshots(inputs, year, [as_of]), inputs["lookup_responses"], as_of
    )


def coverage_rollup(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the share of broadcasts found and linked in the fixture database by competition, group and overall."""
    inputs = InputTables(spark, data_dir)
    return compute_link_coverage(
        _build_snapshots(inputs, year),
        inputs["lookup_responses"],
        inputs["broadcast_links"],
    )


def recurring_audit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report teams whose fixture lookups failed on multiple days in the audit logs."""
    return find_recurring_errors(InputTables(spark, data_dir)["audit_entries"])
