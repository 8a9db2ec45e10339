"""Publish: look up delta rows in the fixture search and link their channels to the matching fixtures.

Outcomes are persisted first, and links and audit messages are derived from the stored copy. Recomputing
the outcomes after the links were inserted would turn every ``added`` into ``present``.

A day can be republished, for example after an alias fix. Its outcomes are then overwritten with those of the current
delta, and only rows flagged ``is_new`` are written to the link table and the audit logs.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.messages import audit_message, format_timestamp
from airledger.operators.joins import join_on
from airledger.operators.lookups import look_up_outcomes
from airledger.plans.delta import run_daily_delta
from airledger.plans.links import DAILY, LINKS, select_new_links, init_link_table
from airledger.plans.outcomes import OUTCOMES, link_stored_outcomes
from airledger.schemas import LINK, DayAndGroup
from airledger.session import run_concurrently
from airledger.sources.audit_log import HEADERS, AuditLog
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize, scratch_scope
from airledger.sources.store import Store, build_partition_filter

log = logging.getLogger(__name__)

DEFAULT_RUN_TIME = time(6)


class PublishResult(NamedTuple):
    outcomes: DataFrame
    counts: DataFrame


def compute_outcomes(
    delta: DataFrame, responses: DataFrame, links: DataFrame
) -> DataFrame:
    """Classify each numbered delta row and matching fixture as ``added``, ``present``, ``postponed`` or ``error``.

    Only the first row with a new (fixture, channel) pair is marked ``added``, so publishing several run
    dates in one batch is equivalent to publishing them sequentially.
    """
    outcome_key = ["run_date", "grp", "row_no", "pos"]
    detail_columns = [
        "lookup_key",
        "channel",
        "home",
        "away",
        "fixture_id",
        "status",
        "error_code",
    ]
    matched = materialize(
        look_up_outcomes(delta, responses).select(*outcome_key, *detail_columns)
    )
    live = matched.filter("status = 'live'").select(*LINK, *outcome_key)
    new_links = select_new_links(live, links, outcome_key).select(
        *outcome_key, F.lit("added").alias("link_status")
    )
    status = F.expr("IF(status = 'live', coalesce(link_status, 'present'), status)")
    return (
        join_on(matched, new_links, outcome_key, "left")
        .withColumn("status", status)
        .drop("link_status")
    )


def with_audit_messages(
    outcomes: DataFrame, run_time: time = DEFAULT_RUN_TIME
) -> DataFrame:
    """Filter out ``present`` outcomes and add the audit ``message`` and the run's ``stamp_text``."""
    return outcomes.filter("status != 'present'").withColumns(
        {
            "stamp_text": format_timestamp(F.col("run_date"), run_time),
            "message": audit_message(),
        }
    )


@scratch_scope()
def publish_runs(
    store: Store,
    delta: DataFrame,
    responses: DataFrame,
    runs: Sequence[DayAndGroup],
    run_time: time = DEFAULT_RUN_TIME,
) -> None:
    """Publish the given runs to the link table and audit logs, skipping those whose outcomes are unchanged.

    Any interrupted run is completed first to avoid duplicates. A link stays ``added`` for the run that added it.
    """
    _record_outcomes(store, run_time)
    if not runs:
        return
    link_partitions = store[LINKS].partitions().keys()
    sources = {(DAILY, *run) for run in runs}
    run_partitions = {
        partition for partition in link_partitions if partition[:3] in sources
    }
    other_links = store[LINKS].read(link_partitions - run_partitions, in_buckets=True)
    outcomes = compute_outcomes(
        delta.filter(build_partition_filter(OUTCOMES.partition_by, runs)),
        responses,
        other_links,
    )
    if len(store[OUTCOMES].missing(runs)) == len(runs):
        store[OUTCOMES].replace(outcomes.withColumn("is_new", F.lit(True)), runs)
    else:
        _revise_outcomes(
            store, materialize(outcomes), runs, store[LINKS].read(run_partitions)
        )
    _record_outcomes(store, run_time)


def _revise_outcomes(
    store: Store, outcomes: DataFrame, runs: Sequence[DayAndGroup], run_links: DataFrame
) -> None:
    """Overwrite the runs whose outcomes changed, setting ``is_new`` for links and messages they have not recorded."""
    table = store[OUTCOMES]
    stored = table.read(runs).select(*outcomes.columns)
    changed_runs = (
        outcomes.exceptAll(stored)
        .union(stored.exceptAll(outcomes))
        .select(*table.partition_by)
        .distinct()
    )
    # Exclude ``row_no`` from the comparison, since one new delta row renumbers the rest.
    previous = stored.drop("row_no").distinct()
    flagged = join_on(
        outcomes, previous.withColumn("was_said", F.lit(True)), previous.columns, "left"
    )
    flagged = join_on(
        flagged, run_links.select(*LINK, F.lit(True).alias("was_linked")), LINK, "left"
    )
    is_new = F.expr("IF(status = 'added', was_linked, was_said) IS NULL")
    table.replace(
        flagged.withColumn("is_new", is_new),
        {*map(tuple, changed_runs.collect()), *table.missing(runs)},
    )


def find_unlogged_runs(store: Store, status: str) -> dict[int, list[DayAndGroup]]:
    """Return the published runs missing from the audit log for ``status``, grouped by outcomes table version."""
    versions = {
        run: metadata.version for run, metadata in store[OUTCOMES].partitions().items()
    }
    missing = AuditLog(store, status).missing(
        (day, version) for (day, _), version in versions.items()
    )
    runs_by_version = defaultdict(list)
    for (day, grp), version in versions.items():
        if (day, version) in missing:
            runs_by_version[version].append((day, grp))
    return runs_by_version


def _record_outcomes(store: Store, run_time: time) -> None:
    def append_messages(status: str) -> None:
        for version, runs in find_unlogged_runs(store, status).items():
            outcomes = (
                store[OUTCOMES].read(runs).filter(f"status = '{status}' AND is_new")
            )
            AuditLog(store, status).append(
                with_audit_messages(outcomes, run_time),
                {day for day, _ in runs},
                version,
            )

    append_tasks = (partial(append_messages, status) for status in HEADERS)
    run_concurrently(store.spark, partial(link_stored_outcomes, store), *append_tasks)


def compute_run_counts(
    delta: DataFrame, outcomes: DataFrame, runs: Sequence[DayAndGroup]
) -> DataFrame:
    """Count delta rows and outcomes by status for each run date and group. Empty runs get zero counts."""
    days = (
        F.lit([day.isoformat() for day, _ in runs])
        .cast("array<date>")
        .alias("run_date")
    )
    groups = F.lit([grp for _, grp in runs]).cast("array<string>").alias("grp")
    events = (
        delta.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(days, groups)), F.lit("run").alias("status"))
        .union(delta.selectExpr("run_date", "grp", "'delta'"))
        .union(outcomes.select("run_date", "grp", "status"))
    )
    counts = events.groupBy("run_date", "grp").agg(
        F.expr("count_if(status = 'delta') AS delta_rows"),
        F.expr("count_if(status = 'added') AS added"),
        F.expr("count_if(status = 'present') AS present"),
        F.expr("count_if(status = 'postponed') AS postponed"),
        F.expr("count_if(status = 'error') AS errors"),
    )
    return counts.withColumn("no_events", F.expr("delta_rows = 0"))


def log_run_counts(counts: DataFrame) -> None:
    """Log one line for each run date and group."""
    for run in sorted(counts.collect()):
        summary = (
            "no events"
            if run.no_events
            else f"{run.added} links added, {run.present} already present"
        )
        log.info("%s %s: %s", run.run_date, run.grp, summary)


def publish_day(
    store: Store,
    inputs: InputTables,
    run_date: date | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
    run_time: time = DEFAULT_RUN_TIME,
) -> PublishResult:
    """Compute and publish the delta for one scrape date (default: latest) and the given groups (default: all)."""
    (runs, delta), _ = run_concurrently(
        store.spark,
        lambda: run_daily_delta(store, inputs, run_date, year, groups),
        lambda: init_link_table(store, inputs["broadcast_links"]),
    )
    publish_runs(store, delta, inputs["lookup_responses"], runs, run_time)
    outcomes = store[OUTCOMES].read(runs)
    return PublishResult(outcomes, compute_run_counts(delta, outcomes, runs))


def publish_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Publish a day's delta, log each group's counts, and return every outcome."""
    result = publish_day(
        Store(spark, output_dir), InputTables(spark, data_dir), run_date, year, groups
    )
    log_run_counts(result.counts)
    return result.outcomes.drop("run_date", "is_new")


def publish_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Publish a day's delta and return each group's counts, including links added and already present."""
    return publish_day(
        Store(spark, output_dir), InputTables(spark, data_dir), run_date, year, groups
    ).counts


def write_audit_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    run_time: time = DEFAULT_RUN_TIME,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Publish a day's delta, append to both audit logs, and return the messages, including postponements."""
    result = publish_day(
        Store(spark, output_dir),
        InputTables(spark, data_dir),
        run_date,
        year,
        groups,
        run_time,
    )
    messages = with_audit_messages(result.outcomes, run_time)
    return messages.select("grp", "row_no", "pos", "status", "stamp_text", "message")
