"""Legacy rugby rules, kept so that desks still using them can replay and compare their results.

Unlike the current rules, they:

- filter on a competition watchlist and two exact sport names, and don't split teams at ``vs.``;
- require a canonical competition, silently drop invalid dates and never deduplicate a snapshot;
- compare on channel and teams only, so rebroadcasts and duplicate aliases collide and drop out of the delta;
- store each day's delta, not its snapshot, as history, so an unchanged listing reappears every third day;
- report a net score instead of counts of added and already present links.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import MissingSnapshotError
from airledger.functions.dates import DEFAULT_YEAR, date_range, day_array, explode_days
from airledger.functions.keys import legacy_key
from airledger.functions.names import split_teams
from airledger.operators.aliases import Aliases, translate
from airledger.operators.joins import join_on
from airledger.operators.lookups import (
    BAD_JSON,
    MISSING_KEY,
    NOT_FOUND,
    look_up_outcomes,
)
from airledger.operators.projection import compute_once
from airledger.plans.delta import deltas
from airledger.plans.resolve import (
    get_dated_listings,
    require_days,
    resolve_dates,
    schedule_order,
)
from airledger.schemas import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from airledger.sources.csv_records import read_csv_by_position
from airledger.sources.inputs import InputTables, scrape_days
from airledger.sources.scratch import materialize
from airledger.sources.snapshot_csv import (
    RESOLVED_FIELDS,
    RESOLVED_SUFFIX,
    DailyCsvFolder,
    parse_date_from_path,
)
from airledger.sources.store import Store, Table, TableSpec

# The sports covered by the legacy rules, and the group whose aliases are used for both.
RUGBY_SPORTS = ("Rugby Union", "Rugby League")
ALIAS_GROUP = "Rugby Union"

_ROW_COLUMNS = ("snapshot_date", "seq", *CANONICAL_COLUMNS)

# Each partition holds the day's snapshot until a replay overwrites it with the delta; its label records which.
LEGACY_DAYS = TableSpec(
    "legacy_days",
    f"run_date date, snapshot_date date, seq bigint, {CANONICAL_SCHEMA}",
    ("run_date",),
)
LEGACY_SUBMISSIONS = TableSpec(
    "legacy_submissions",
    "run_date date, fixture_id string, channel string",
    ("run_date",),
)
_SNAPSHOT, _DELTA = "snapshot", "delta"


def resolve_legacy(
    listings: DataFrame,
    aliases: Aliases,
    watchlist: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Resolve the rugby listings on the watchlist, without deduplicating.

    Returns one row per listing and combination of home, away, competition and channel aliases with non-null targets.
    """
    aliases = aliases.for_groups([ALIAS_GROUP]).map(
        lambda table: table.drop("grp").filter("target_name IS NOT NULL")
    )
    home_name, away_name = split_teams(F.col("teams"))
    df = join_on(
        listings.filter(F.col("sport").isin(*RUGBY_SPORTS)),
        watchlist.distinct(),
        ["comp"],
        "left_semi",
    )
    df = compute_once(
        get_dated_listings(df, year), home_name=home_name, away_name=away_name
    )
    df = translate(df, aliases.teams, "home_name", into="home")
    df = translate(df, aliases.teams, "away_name", into="away")
    df = translate(df, aliases.comps, "comp", into="comp")
    return translate(df, aliases.channels, "channel", into="channel").select(
        *_ROW_COLUMNS
    )


def store_legacy_snapshots(
    store: Store, resolved: DataFrame, days: Sequence[date]
) -> None:
    """Write the snapshots for ``days`` in schedule order. The next replay restarts from the earliest of them."""
    snapshots = resolved.withColumn("run_date", F.col("snapshot_date"))
    store[LEGACY_DAYS].replace(snapshots, days, label=_SNAPSHOT, order=schedule_order())


def compute_legacy_deltas(
    resolved: DataFrame, days: Sequence[date], history: DataFrame | None = None
) -> DataFrame:
    """Compute the legacy deltas for consecutive days, given the deltas of the previous two days in ``history``.

    Each day depends on the previous two, but only within a key. Rows are therefore grouped by key, with one entry
    per day, and each key is folded over the dates independently. This takes two shuffles for any number of days.
    """
    key = legacy_key().alias("key")
    row_struct = F.struct(*_ROW_COLUMNS)
    snapshots = resolved.filter(F.col("snapshot_date").isin(list(days))).selectExpr(
        "snapshot_date AS run_date", *_ROW_COLUMNS
    )
    candidates = snapshots if history is None else snapshots.unionByName(history)
    entries_by_key = (
        candidates.groupBy(key, "run_date")
        .agg(
            F.struct(
                F.count("*").alias("copies"), F.min(row_struct).alias("row")
            ).alias("entry")
        )
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("run_date", "entry"))).alias(
                "entries"
            )
        )
    )

    def get_entry(day: Column) -> Column:
        return F.try_element_at("entries", day)

    def append_daily_delta(acc: Column, day: Column) -> Column:
        previous_rows = F.array_compact(F.slice(acc, -2, 2))
        candidate = F.coalesce(get_entry(day)["row"], F.get(previous_rows, 0))
        is_unique = (
            F.coalesce(get_entry(day)["copies"], F.lit(0)) + F.size(previous_rows) == 1
        )
        recently_aired = F.datediff(day, candidate["air_date"]).isin(1, 2)
        return F.concat(acc, F.array(F.when(is_unique & ~recently_aired, candidate)))

    run_dates = day_array(days)
    first_day = F.get(run_dates, 0)
    delta_rows = F.aggregate(
        run_dates,
        F.array(get_entry(first_day - 2)["row"], get_entry(first_day - 1)["row"]),
        append_daily_delta,
    )
    return (
        entries_by_key.select(F.posexplode(delta_rows).alias("slot", "row"))
        .filter("slot >= 2 AND row IS NOT NULL")
        .select(F.date_add(first_day - 2, F.col("slot")).alias("run_date"), "row.*")
    )


def replay_days(
    store: Store, resolved: DataFrame, scraped_days: Sequence[date]
) -> DataFrame:
    """Replay the date range spanned by ``scraped_days``, resuming after the last replayed day; return the deltas.

    Each day's snapshot is written first, unless it already exists, and is then overwritten by its delta, even if empty.
    """
    table = store[LEGACY_DAYS]
    days = date_range(scraped_days)
    partitions = table.partitions()
    snapshot_days = {
        day for day, metadata in partitions.items() if metadata.label == _SNAPSHOT
    }
    replayed = {day for day in partitions if day < min(snapshot_days, default=date.max)}
    pending = [day for day in days if day > max(replayed, default=date.min)]
    if gaps := sorted(set(date_range([*replayed, *days])) - replayed - set(pending)):
        raise MissingSnapshotError(
            f"The stored legacy history lacks the delta of {', '.join(map(str, gaps))}"
        )
    if pending:
        history = _read_history(
            table, [pending[0] - timedelta(2), pending[0] - timedelta(1)]
        )
        store_legacy_snapshots(
            store, resolved, [day for day in pending if day not in snapshot_days]
        )
        table.replace(
            compute_legacy_deltas(table.read(pending), pending, history),
            pending,
            label=_DELTA,
            order=schedule_order(),
        )
    return _read_history(table, days)


def _read_history(table: Table, days: Sequence[date]) -> DataFrame:
    try:
        return table.read(days)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingSnapshotError(
            f"The stored legacy history is incomplete: {error.getMessage()}"
        ) from error


def publish_legacy(
    store: Store, delta: DataFrame, responses: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Export the deltas as CSV files, submit the rows read back from them, and return each day's score.

    Every matched live fixture counts as submitted, even if it is already linked. The net score subtracts one for
    each postponement, lookup miss and malformed JSON response, and can be negative.
    """
    csv_folder = DailyCsvFolder(
        store.spark, store.folder("legacy_csv"), RESOLVED_SUFFIX
    )
    csv_folder.write(delta, "run_date", days, RESOLVED_FIELDS, schedule_order())
    # Legacy values are never null, so an empty CSV field was originally an empty string.
    csv_rows = read_csv_by_position(
        store.spark, csv_folder.paths(days), CANONICAL_COLUMNS
    ).fillna("")
    lookup_results = look_up_outcomes(
        csv_rows.withColumn("run_date", parse_date_from_path(F.col("file_url"))),
        responses,
    )
    outcomes = materialize(
        lookup_results.select(
            "run_date", "fixture_id", "channel", "status", "error_code"
        )
    )
    store[LEGACY_SUBMISSIONS].replace(outcomes.filter("status = 'live'"), days)

    date_spine = store.spark.range(1, numPartitions=1).select(
        explode_days(days).alias("run_date")
    )
    return (
        outcomes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            F.expr("count_if(status = 'live') AS submitted"),
            F.expr("count_if(status = 'postponed') AS postponed"),
            F.expr(f"count_if(error_code = '{NOT_FOUND}') AS not_found"),
            F.expr(f"count_if(error_code = '{BAD_JSON}') AS bad_json"),
            F.expr(f"count_if(error_code = '{MISSING_KEY}') AS missing_key"),
        )
        .withColumn("net", F.expr("submitted - postponed - not_found - bad_json"))
    )


def compare_rules(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the legacy and current deltas per broadcast: on how many days each emits it, and which emits it first."""
    key_cols = ("air_date", "channel", "comp", "home", "away")
    combined = legacy.selectExpr(*key_cols, "run_date", "true AS is_legacy").union(
        current.selectExpr(*key_cols, "run_date", "false")
    )
    verdict_expr = """
        CASE
            WHEN current_days = 0 THEN 'legacy_only'
            WHEN legacy_days = 0 THEN 'current_only'
            WHEN legacy_first < current_first THEN 'legacy_earlier'
            WHEN legacy_first > current_first THEN 'current_earlier'
            ELSE 'same_day'
        END
    """
    return (
        combined.distinct()
        .groupBy(*key_cols)
        .agg(
            F.expr("count_if(is_legacy) AS legacy_days"),
            F.expr("count_if(NOT is_legacy) AS current_days"),
            F.expr("min(run_date) FILTER (WHERE is_legacy) AS legacy_first"),
            F.expr("min(run_date) FILTER (WHERE NOT is_legacy) AS current_first"),
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )


def _resolve_inputs(inputs: InputTables, year: int) -> DataFrame:
    return resolve_legacy(
        inputs.listings(), inputs.aliases(), inputs["legacy_watchlist"], year
    )


def legacy_resolve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Resolve the rugby listings on the watchlist using the legacy rules, store them by day and return them."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    days = require_days(inputs["raw_listings"], days)
    store_legacy_snapshots(store, _resolve_inputs(inputs, year), days)
    return store[LEGACY_DAYS].read(days).drop("run_date")


def legacy_delta_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Replay the raw history using the legacy rules, and return the delta for each calendar day."""
    inputs = InputTables(spark, data_dir)
    return replay_days(
        Store(spark, output_dir),
        _resolve_inputs(inputs, year),
        scrape_days(inputs["raw_listings"]),
    )


def legacy_publish_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Replay and publish the legacy deltas, and return each day's submissions, failures and net score."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    days = date_range(scrape_days(inputs["raw_listings"]))
    return publish_legacy(
        store,
        replay_days(store, _resolve_inputs(inputs, year), days),
        inputs["lookup_responses"],
        days,
    )


def legacy_current_diff(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report whether the legacy rules, current rules or both would publish each rugby broadcast, and which first."""
    inputs = InputTables(spark, data_dir)
    days = scrape_days(inputs["raw_listings"])
    current = deltas(
        resolve_dates(
            inputs.listings(), inputs.aliases().for_groups(RUGBY_SPORTS), year
        ),
        days,
    )
    return compare_rules(
        compute_legacy_deltas(_resolve_inputs(inputs, year), date_range(days)), current
    )
