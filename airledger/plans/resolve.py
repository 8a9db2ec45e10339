"""Resolve raw listings into one deduplicated snapshot of canonical broadcasts per group and day.

All groups and days are processed in a single query plan: four alias joins and one aggregation.
"""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import BadDateError, MissingSnapshotError
from airledger.functions.dates import DEFAULT_YEAR, air_date, air_time, date_status
from airledger.functions.free_dates import parse_freeform_air_date
from airledger.functions.names import has_team_separator
from airledger.operators.aliases import (
    Aliases,
    route_to_groups,
    route_to_targets,
    translate,
    get_valid_aliases,
)
from airledger.operators.dedup import keep_first, keep_first_per_day
from airledger.operators.joins import join_on
from airledger.operators.projection import compute_once
from airledger.schemas import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
    SNAPSHOT_SCHEMA,
    DayAndGroup,
)
from airledger.session import run_concurrently
from airledger.sources.inputs import InputTables, get_group_names, scrape_days
from airledger.sources.scratch import materialize, create_scratch_folder
from airledger.sources.snapshot_csv import read_resolved_csv, write_resolved_csv
from airledger.sources.store import Store, TableSpec, build_partition_filter

REJECT_REASONS = (
    "missing_date",
    "bad_date",
    "no_separator",
    "unknown_channel",
    "unknown_home",
    "unknown_away",
)

_NAME_COLUMNS = tuple(column for column in SNAPSHOT_KEY if column != "snapshot_date")
_LISTING_ID_SCHEMA = "grp string, seq bigint, snapshot_date date"
_RAW_TEXT_SCHEMA = (
    "date_text string, time_text string, channel string, comp string, teams string"
)
SNAPSHOTS = TableSpec(
    "snapshots", SNAPSHOT_SCHEMA, ("snapshot_date", "grp"), compression="zstd"
)
BAD_DATES = TableSpec(
    "bad_dates", f"{_LISTING_ID_SCHEMA}, {_RAW_TEXT_SCHEMA}", ("snapshot_date", "grp")
)
REJECTS = TableSpec(
    "rejects",
    f"{_LISTING_ID_SCHEMA}, reason string, {_RAW_TEXT_SCHEMA}",
    ("snapshot_date", "reason"),
)


def with_air_times(
    listings: DataFrame, year: int = DEFAULT_YEAR, strict: bool = False
) -> DataFrame:
    """Add ``air_at``, ``air_date`` and a ``status`` of ``missing``, ``bad`` or ``ok``; ``strict`` fails on ``bad``."""
    parsed = compute_once(
        listings, air_at=air_time(F.col("date_text"), F.col("time_text"), year, strict)
    )
    return parsed.selectExpr(
        "*",
        "CAST(air_at AS date) AS air_date",
        "IF(date_text IS NULL OR time_text IS NULL, 'missing', nvl2(air_at, 'ok', 'bad')) AS status",
    )


def _with_air_date(listings: DataFrame, year: int, free_form: bool) -> DataFrame:
    text_cols = F.col("date_text"), F.col("time_text")
    day = air_date(*text_cols, year)
    return compute_once(
        listings,
        air_date=(
            F.coalesce(day, parse_freeform_air_date(*text_cols, year))
            if free_form
            else day
        ),
    )


def get_dated_listings(
    listings: DataFrame, year: int = DEFAULT_YEAR, free_form: bool = False
) -> DataFrame:
    """Return the listings with a parseable date heading and time, adding ``air_date``.

    With ``free_form``, the few in nonstandard formats (``15th of Dec.``, ``7 pm``) fall back to free-form parsing.
    """
    return _with_air_date(listings, year, free_form).filter("air_date IS NOT NULL")


def candidates(
    listings: DataFrame,
    aliases: Aliases,
    year: int = DEFAULT_YEAR,
    free_form: bool = False,
) -> DataFrame:
    """Expand each listing to one row per combination of group and canonical channel, competition, home and away.

    The competition may be null; listings without a date, a channel or either team are dropped. Columns of
    ``listings`` that resolution does not replace are passed through.
    """
    team_aliases = get_valid_aliases(aliases.teams)
    # Parse dates and drop titles without a team separator before the first shuffle, which is the largest.
    df = get_dated_listings(
        listings.filter(has_team_separator(F.col("teams"))), year, free_form
    )
    df = (
        route_to_targets(df, aliases.comps)
        .drop("comp")
        .withColumnRenamed("target_name", "comp")
    )
    df = translate(df, get_valid_aliases(aliases.channels), "channel", into="channel")
    df = translate(df, team_aliases, "home_name", into="home")
    df = translate(df, team_aliases, "away_name", into="away")
    return df.drop("date_text", "teams", "home_name", "away_name")


def deduplicate(df: DataFrame, days: Collection[date] | None = None) -> DataFrame:
    """Keep the row with the earliest air date per fixture and channel in each snapshot; scrape order breaks ties.

    This drops replays, and also the later games of a series until the earlier ones are no longer in the guide.
    Passing ``days`` lets a broadcast's name columns be shuffled once for multiple days.
    """
    df = df.select(*SNAPSHOT_COLUMNS)
    order_by = ["air_date", "seq"]
    if days is None:
        return keep_first(df, SNAPSHOT_KEY, order_by)
    return keep_first_per_day(df, _NAME_COLUMNS, order_by, "snapshot_date", days)


def resolve(
    listings: DataFrame,
    aliases: Aliases,
    year: int = DEFAULT_YEAR,
    free_form: bool = False,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Build every group's snapshots for the given ``days`` (default: all days in ``listings``)."""
    return deduplicate(candidates(listings, aliases, year, free_form), days)


def resolve_dates(
    listings: DataFrame, aliases: Aliases, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Like ``resolve``, but without ``seq``, ``time_text`` and ``sport``. To limit the days, filter ``listings`` first.

    A fixture's names are shuffled once per channel, with a date array whose size is bounded by the calendar. All days
    of a broadcast end up in the same partition, so grouping the result by broadcast needs no further shuffle.
    """
    dates = F.sort_array(F.collect_set(F.struct("snapshot_date", "air_date"))).alias(
        "dates"
    )
    earliest = "inline(filter(dates, (own, at) -> at = 0 OR NOT own.snapshot_date <=> dates[at - 1].snapshot_date))"
    fixtures = (
        candidates(listings, aliases, year).groupBy(*reversed(_NAME_COLUMNS)).agg(dates)
    )
    return fixtures.selectExpr(*_NAME_COLUMNS, earliest).select(
        *SNAPSHOT_KEY, "air_date"
    )


def schedule_order() -> list[Column | str]:
    """Return the sort keys: air date, competition and home team, with ties broken by newest snapshot, then ``seq``."""
    return [
        "air_date",
        F.asc_nulls_last("comp"),
        "home",
        F.desc("snapshot_date"),
        "seq",
        "channel",
        "away",
    ]


def bad_dates(
    listings: DataFrame, aliases: Aliases, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the tracked listings whose date heading or time is present but unparseable, once per group."""
    validated = compute_once(
        listings, status=date_status(F.col("date_text"), F.col("time_text"), year)
    )
    return route_to_groups(
        validated.filter("status = 'bad'").drop("status"), aliases.comps
    )


def undated(
    listings: DataFrame, aliases: Aliases, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the tracked listings whose date or time is null or fails even free-form parsing, once per group."""
    return route_to_groups(
        _with_air_date(listings, year, free_form=True).filter("air_date IS NULL"),
        aliases.comps,
    )


def diagnose_listings(
    listings: DataFrame, aliases: Aliases, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each routed listing with its candidate count in ``fan_out`` and a reject ``reason`` if it has none."""

    def with_target_count(
        df: DataFrame, alias_table: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        keys = alias_table.withColumnRenamed("source_name", input_col).drop(
            "target_name"
        )
        return join_on(
            df,
            keys.groupBy(*keys.columns).agg(F.count("*").alias(output_col)),
            keys.columns,
            "left",
        )

    df = with_target_count(
        route_to_groups(listings, aliases.comps),
        aliases.comps.distinct(),
        "comp",
        output_col="comps",
    )
    # The team joins are the most likely to shuffle, so run them last, once the other text columns can be pruned.
    df = compute_once(
        df, status=date_status(F.col("date_text"), F.col("time_text"), year)
    )
    df = with_target_count(
        df, get_valid_aliases(aliases.channels), "channel", output_col="channels"
    )
    df = with_target_count(
        df, get_valid_aliases(aliases.teams), "home_name", output_col="homes"
    )
    df = with_target_count(
        df, get_valid_aliases(aliases.teams), "away_name", output_col="aways"
    )
    reason = """
        CASE
            WHEN status != 'ok' THEN concat(status, '_date')
            WHEN away_name IS NULL THEN 'no_separator'
            WHEN channels IS NULL THEN 'unknown_channel'
            WHEN homes IS NULL THEN 'unknown_home'
            WHEN aways IS NULL THEN 'unknown_away'
        END
    """
    return (
        df.withColumn("reason", F.expr(reason))
        .withColumn(
            "fan_out", F.expr("IF(reason IS NULL, channels * comps * homes * aways, 0)")
        )
        .drop("status", "channels", "comps", "homes", "aways")
    )


def require_days(listings: DataFrame, days: Sequence[date] | None) -> list[date]:
    """Return the requested days (default: all scraped days), raising if any of them was never scraped."""
    if days is None:
        return scrape_days(listings)
    available_days = scrape_days(
        listings.filter(F.col("snapshot_date").isin(list(days)))
    )
    if missing := sorted(set(days) - set(available_days)):
        raise MissingSnapshotError(
            f"There is no raw snapshot for {', '.join(map(str, missing))}"
        )
    return available_days


def store_snapshots(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    days: Sequence[date] | None = None,
    groups: Sequence[str] | None = None,
    year: int = DEFAULT_YEAR,
    strict: bool = False,
    free_form: bool = False,
) -> None:
    """Resolve and store snapshots for the given days and groups (default: all), leaving other partitions unchanged."""
    partitions = list(
        product(require_days(listings, days), get_group_names(aliases, groups))
    )
    replace_snapshots(store, listings, aliases, partitions, year, strict, free_form)


def replace_snapshots(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    partitions: Sequence[DayAndGroup],
    year: int = DEFAULT_YEAR,
    strict: bool = False,
    free_form: bool = False,
) -> None:
    """Overwrite the given snapshot partitions, including empty ones, and quarantine their listings with bad dates.

    With ``strict``, an unparseable date raises before anything is written. Untracked listings are ignored.
    """
    if not partitions:
        return
    unparseable = (undated if free_form else bad_dates)(listings, aliases, year)
    malformed = unparseable.dropna(subset=["date_text", "time_text"])
    if strict and (
        bad_row := malformed.filter(
            build_partition_filter(BAD_DATES.partition_by, partitions)
        ).first()
    ):
        raise BadDateError(
            f"Listing {bad_row.seq} of {bad_row.grp} airs {bad_row.date_text!r} {bad_row.time_text!r}"
        )
    snapshots = resolve(
        listings, aliases, year, free_form, {day for day, _ in partitions}
    )
    run_concurrently(
        store.spark,
        lambda: store[SNAPSHOTS].replace(snapshots, partitions, has_full_tasks=True),
        lambda: store[BAD_DATES].replace(unparseable, partitions),
    )


def get_resolved_partitions(store: Store) -> set[DayAndGroup]:
    """Return the (day, group) partitions present in both the snapshot and quarantine tables."""
    return store[SNAPSHOTS].partitions().keys() & store[BAD_DATES].partitions().keys()


def export_snapshots(
    store: Store, folder: str, partitions: Sequence[DayAndGroup] | None = None
) -> None:
    """Write stored snapshots as CSV files in schedule order, one per group and day."""
    table = store[SNAPSHOTS]
    partitions = list(table.partitions()) if partitions is None else partitions
    if missing := table.missing(partitions):
        raise MissingSnapshotError(
            f"Not stored: {', '.join(f'{grp} on {day}' for day, grp in missing)}"
        )
    write_resolved_csv(table.read(partitions), folder, partitions, schedule_order())


def store_rejects(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    days: Sequence[date] | None = None,
    year: int = DEFAULT_YEAR,
) -> None:
    """Overwrite the given days' rejects (tracked listings that fail to resolve), partitioned by day and reason."""
    rejects = diagnose_listings(listings, aliases, year).filter("reason IS NOT NULL")
    store[REJECTS].replace(
        rejects, product(require_days(listings, days), REJECT_REASONS)
    )


def parse_air_times(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, strict: bool = False
) -> DataFrame:
    """Return each raw listing's parsed air time and parse status."""
    return with_air_times(InputTables(spark, data_dir).listings(), year, strict).select(
        "seq", "status", "air_at", "air_date"
    )


def route_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each raw listing to every group that tracks it, splitting its teams into home and away."""
    inputs = InputTables(spark, data_dir)
    routed = route_to_groups(inputs["raw_listings"], inputs["comp_aliases"])
    return routed.select(
        "grp",
        "seq",
        "snapshot_date",
        "sport",
        "channel",
        "comp",
        "home_name",
        "away_name",
    )


def resolve_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
    groups: Sequence[str] | None = None,
    year: int = DEFAULT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Resolve and store one deduplicated snapshot per group and day, and return the stored snapshots."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    store_snapshots(
        store, inputs.listings(), inputs.aliases(), days, groups, year, strict
    )
    return store[SNAPSHOTS].read()


def resolve_free_form_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
    groups: Sequence[str] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Store snapshots with free-form date and time parsing enabled, and flag the returned rows that required it."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    store_snapshots(
        store, inputs.listings(), inputs.aliases(), days, groups, year, free_form=True
    )
    listings = inputs.listings().filter(
        F.col("snapshot_date").isin({day for day, _ in store[SNAPSHOTS].partitions()})
    )
    nonstandard = listings.filter(
        date_status(F.col("date_text"), F.col("time_text"), year) == "bad"
    )
    # Materialize the small side of the join so that Spark knows its size before it starts shuffling the snapshots.
    flagged = (
        store[SNAPSHOTS]
        .read()
        .join(
            materialize(nonstandard.selectExpr("seq", "true AS free_form")),
            "seq",
            "left",
        )
    )
    return flagged.selectExpr(*SNAPSHOT_COLUMNS, "free_form IS NOT NULL AS free_form")


def resolved_snapshot_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Export every group's snapshots as dated CSV files, then read them back and return the result."""
    inputs = InputTables(spark, data_dir)
    root = output_dir or create_scratch_folder(spark)
    days = scrape_days(inputs["raw_listings"])
    partitions = list(product(days, get_group_names(inputs.aliases())))
    snapshots = resolve(inputs.listings(), inputs.aliases(), year, days=days)
    write_resolved_csv(snapshots, root, partitions, schedule_order())
    return read_resolved_csv(spark, root, partitions, strict=True)


def rejected_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Store and return the tracked listings that fail to resolve, each with the first applicable reject reason."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    store_rejects(store, inputs.listings(), inputs.aliases(), year=year)
    return store[REJECTS].read()
