"""Jobs that apply alias edits, preview their impact, and resolve history with point-in-time aliases.

The latest valid edit of an alias determines whether it exists. Removals are stored as tombstones, so a
late-arriving older addition can't restore an alias, and the result is independent of batch order.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import ALIAS_KINDS, Aliases
from airledger.operators.dedup import keep_last
from airledger.plans.resolve import (
    SNAPSHOTS,
    candidates,
    replace_snapshots,
    require_days,
    resolve,
)
from airledger.schemas import ALIAS_COLUMNS, BROADCAST_KEY
from airledger.session import run_concurrently
from airledger.sources.inputs import InputTables, get_group_names, scrape_days
from airledger.sources.scratch import materialize
from airledger.sources.store import Store, TableSpec

ALIAS_STATE = TableSpec(
    "aliases",
    "kind string, grp string, source_name string, target_name string, edit_id bigint, edited_at timestamp_ntz,"
    " edit_op string",
    ("kind",),
)
INVALID_EDITS = TableSpec(
    "invalid_edits",
    "edited_on date, edit_id bigint, edited_at timestamp_ntz, alias_kind string, grp string, edit_op string,"
    " source_name string, target_name string",
    ("edited_on",),
)

_IS_VALID = f"""
    alias_kind IN {ALIAS_KINDS} AND edit_op IN ('add', 'remove')
    AND source_name IS NOT NULL AND (alias_kind = 'channel' OR grp IS NOT NULL)
"""
_EDIT_ORDER = ("edited_at", "edit_id")


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the valid edits in the alias state schema. ``grp`` is always set to null for channel aliases."""
    return edits.filter(_IS_VALID).selectExpr(
        "alias_kind AS kind",
        "IF(alias_kind = 'channel', NULL, grp) AS grp",
        *ALIAS_COLUMNS[2:],
        "edit_id",
        "edited_at",
        "edit_op",
    )


def _as_additions(aliases: Aliases) -> DataFrame:
    """Convert the alias lists to ``add`` edits with a null timestamp, so that any real edit overrides them."""
    alias_rows = aliases.rows().filter("source_name IS NOT NULL")
    return alias_rows.selectExpr(
        "*",
        "bigint(NULL) AS edit_id",
        "CAST(NULL AS timestamp_ntz) AS edited_at",
        "'add' AS edit_op",
    )


def _get_latest_edits(changes: DataFrame) -> DataFrame:
    return keep_last(changes, ALIAS_COLUMNS, _EDIT_ORDER)


def _get_active_aliases(state: DataFrame) -> DataFrame:
    return state.filter("edit_op = 'add'").drop("edit_op")


def _materialize_by_kind(alias_rows: DataFrame) -> Aliases:
    """Materialize each alias kind as a separate table.

    Spark estimates table size from file size, so in a shared table many team aliases would make all three look large.
    """
    aliases = Aliases.from_rows(materialize(alias_rows))
    tables = aliases.channels, aliases.comps, aliases.teams
    return Aliases(
        *run_concurrently(
            alias_rows.sparkSession, *(partial(materialize, table) for table in tables)
        )
    )


def edited_aliases(aliases: Aliases, edits: DataFrame) -> Aliases:
    """Return the aliases with the edits applied, without modifying a store."""
    return _materialize_by_kind(
        _get_active_aliases(
            _get_latest_edits(
                _as_additions(aliases).unionByName(get_valid_edits(edits))
            )
        )
    )


def init_alias_tables(store: Store, aliases: Aliases) -> None:
    """Initialize the stored alias tables from the alias lists, skipping partitions that already exist."""
    table = store[ALIAS_STATE]
    table.replace(_as_additions(aliases).distinct(), table.missing(ALIAS_KINDS))


def merge_edits(store: Store, edits: DataFrame) -> None:
    """Merge a batch of edits into the stored alias tables and quarantine the invalid ones."""
    invalid_edits = edits.filter(f"NOT ({_IS_VALID})").withColumn(
        "edited_on", F.to_date("edited_at")
    )
    run_concurrently(
        store.spark,
        lambda: store[INVALID_EDITS].upsert(invalid_edits, lambda df: df.distinct()),
        lambda: store[ALIAS_STATE].upsert(get_valid_edits(edits), _get_latest_edits),
    )


def read_aliases(store: Store) -> DataFrame:
    """Return the active aliases, each with its latest edit, if any."""
    return _get_active_aliases(store[ALIAS_STATE].read())


def build_alias_history(aliases: Aliases, edits: DataFrame) -> Aliases:
    """Return the aliases with their validity date ranges. An edit takes effect the day after it is made."""
    changes = (
        _as_additions(aliases)
        .unionByName(get_valid_edits(edits))
        .withColumn("valid_from", F.to_date("edited_at") + 1)
    )
    daily_changes = keep_last(changes, ["valid_from", *ALIAS_COLUMNS], _EDIT_ORDER)
    next_change = F.lead("valid_from").over(
        Window.partitionBy(*ALIAS_COLUMNS).orderBy("valid_from")
    )
    return _materialize_by_kind(
        _get_active_aliases(daily_changes.withColumn("valid_until", next_change))
    )


def rerun_days(
    store: Store,
    listings: DataFrame,
    aliases: Aliases,
    days: Sequence[date],
    year: int = DEFAULT_YEAR,
) -> None:
    """Recompute the given days' snapshots for every group. Stored groups with no resolved rows are emptied."""
    groups = {
        *get_group_names(aliases),
        *(grp for day, grp in store[SNAPSHOTS].partitions() if day in days),
    }
    replace_snapshots(
        store,
        listings,
        aliases,
        list(product(require_days(listings, days), sorted(groups))),
        year,
    )


def compute_edit_impact(
    listings: DataFrame,
    old_aliases: Aliases,
    new_aliases: Aliases,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Return the broadcasts whose snapshot count differs between the old and new aliases.

    Listings are resolved only once, against the union of both versions, with each target flagged by the versions
    that contain it. A broadcast can only differ if one of its targets gains or loses an alias, so others are skipped.
    """
    combined = (
        old_aliases.rows()
        .selectExpr("*", "true AS is_old")
        .union(new_aliases.rows().selectExpr("*", "false"))
    )
    tagged_aliases = _materialize_by_kind(
        combined.filter("kind = 'comp' OR target_name IS NOT NULL")
        .groupBy(*ALIAS_COLUMNS)
        .agg(F.expr("bool_or(is_old) AS old"), F.expr("bool_or(NOT is_old) AS new"))
        .withColumn(
            "is_edited",
            F.expr("bool_or(old != new) OVER (PARTITION BY kind, grp, target_name)"),
        )
        .withColumn(
            "target_name", F.expr("struct(target_name AS name, old, new, is_edited)")
        )
    )
    targets = ("channel", "comp", "home", "away")

    def has_all_targets(version: str) -> Column:
        return F.expr(" AND ".join(f"{target}.{version}" for target in targets)).alias(
            version
        )

    # A fixture has a bounded number of candidate dates. Collecting them first lets all three aggregations share
    # one shuffle.
    date_candidate = F.struct(
        "snapshot_date", "air_date", has_all_targets("old"), has_all_targets("new")
    )
    return (
        candidates(listings, tagged_aliases, year)
        .filter(" OR ".join(f"{target}.is_edited" for target in targets))
        .groupBy(
            *(F.col(target)["name"].alias(target) for target in reversed(targets)),
            "grp",
        )
        .agg(F.collect_set(date_candidate).alias("readings"))
        .select("grp", *targets, F.inline("readings"))
        .groupBy("grp", "snapshot_date", *targets)
        .agg(
            *(
                F.expr(f"min(air_date) FILTER (WHERE {version}) AS {version}")
                for version in ("old", "new")
            )
        )
        .selectExpr(
            "*",
            "stack(2, old, true, new <=> old, nullif(new, old), false, true) AS (air_date, is_old, is_new)",
        )
        .filter("air_date IS NOT NULL")
        .groupBy(*BROADCAST_KEY)
        .agg(
            F.count_if("is_old").alias("days_before"),
            F.count_if("is_new").alias("days_after"),
        )
        .filter("days_before != days_after")
        .withColumn(
            "effect",
            F.expr(
                "IF(days_before = 0, 'gained', IF(days_after = 0, 'lost', 'changed'))"
            ),
        )
    )


def apply_alias_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the edit feed into the stored alias tables and return the active aliases."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    init_alias_tables(store, inputs.aliases())
    merge_edits(store, inputs["alias_edits"])
    return read_aliases(store)


def rerun_day_after_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Store missing snapshots, recompute only the latest day with the edited aliases, and return all snapshots."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    aliases = inputs.aliases()
    days = scrape_days(inputs["raw_listings"])
    missing_partitions = store[SNAPSHOTS].missing(
        product(days, get_group_names(aliases))
    )
    new_aliases, _ = run_concurrently(
        spark,
        lambda: edited_aliases(aliases, inputs["alias_edits"]),
        lambda: replace_snapshots(
            store, inputs.listings(), aliases, missing_partitions, year
        ),
    )
    rerun_days(store, inputs.listings(), new_aliases, days[-1:], year)
    return store[SNAPSHOTS].read()


def alias_edit_impact(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the broadcasts that the pending edits would add, remove or change across the full history."""
    inputs = InputTables(spark, data_dir)
    new_aliases = edited_aliases(inputs.aliases(), inputs["alias_edits"])
    return compute_edit_impact(inputs.listings(), inputs.aliases(), new_aliases, year)


def resolve_as_of_edits(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Resolve each day's snapshots with the aliases as of the start of that day, so later edits never change them."""
    inputs = InputTables(spark, data_dir)
    return resolve(
        inputs.listings(),
        build_alias_history(inputs.aliases(), inputs["alias_edits"]),
        year,
    )
