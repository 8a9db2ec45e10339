"""Revisions: republish a day after alias edits, preserving the history of earlier runs.

A revision's outcomes are persisted first, and its links and audit messages are derived from the stored copy. The
next call therefore completes an interrupted revision, and no revision is created if it would duplicate the last.
"""

from collections.abc import Sequence
from datetime import date, time
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.operators.joins import join_on
from airledger.plans.alias_edits import edited_aliases
from airledger.plans.delta import (
    DELTAS,
    run_delta,
    compute_deltas_from_store,
    get_window_dates,
)
from airledger.plans.ingest import RawListingSource
from airledger.plans.links import LINKS, init_link_table
from airledger.plans.outcomes import (
    OUTCOMES,
    REVISIONS,
    link_stored_outcomes,
    get_latest_revision,
)
from airledger.plans.publish import (
    DEFAULT_RUN_TIME,
    compute_outcomes,
    publish_runs,
    with_audit_messages,
)
from airledger.plans.resolve import replace_snapshots
from airledger.schemas import BROADCAST_KEY, DayAndGroup
from airledger.session import run_concurrently
from airledger.sources.audit_log import HEADERS, AuditLog
from airledger.sources.inputs import InputTables, get_group_names
from airledger.sources.scratch import materialize, scratch_scope
from airledger.sources.store import Store, build_partition_filter

_JOB = "revision"


def get_latest_revision_partitions(
    store: Store, runs: Sequence[DayAndGroup]
) -> list[tuple[date, str, int]]:
    """Return the partition of each run's latest revision, skipping runs that have none."""
    latest_revisions = {
        (day, grp): revision
        for day, grp, revision in sorted(store[REVISIONS].partitions())
    }
    return [(*run, latest_revisions[run]) for run in runs if run in latest_revisions]


@scratch_scope()
def revise_runs(
    store: Store,
    responses: DataFrame,
    runs: Sequence[DayAndGroup],
    run_time: time = DEFAULT_RUN_TIME,
) -> None:
    """Publish the full delta of the stored snapshots as a new revision of each changed or not yet revised run.

    Links added by any earlier run count as ``present``. ``newly_in_delta`` flags rows absent from the initial delta.
    """
    _record_revisions(store, run_time)
    if not runs:
        return
    table = store[REVISIONS]
    row_key = ["run_date", "grp", "row_no"]
    delta = compute_deltas_from_store(store, runs).filter(
        build_partition_filter(DELTAS.partition_by, runs)
    )
    initial = store[DELTAS].read(runs).select("run_date", *BROADCAST_KEY)
    new_rows = join_on(delta, initial, initial.columns, "left_anti").select(
        *row_key, F.lit(True).alias("newly_in_delta")
    )
    outcomes = join_on(
        compute_outcomes(delta, responses, store[LINKS].read(in_buckets=True)),
        new_rows,
        row_key,
        "left",
    )
    outcomes = materialize(outcomes.fillna({"newly_in_delta": False}))

    revision = 1 + get_latest_revision(store)[0]
    changed_partitions = [
        (*run, revision) for run in _find_changed_runs(store, outcomes, runs)
    ]
    table.replace(outcomes.withColumn("revision", F.lit(revision)), changed_partitions)
    _record_revisions(store, run_time)


def _find_changed_runs(
    store: Store, outcomes: DataFrame, runs: Sequence[DayAndGroup]
) -> set[DayAndGroup]:
    """Return the runs that have no revision or differ from their latest, treating its ``added`` as ``present``."""
    latest_partitions = get_latest_revision_partitions(store, runs)
    unrevised_runs = set(runs) - {(day, grp) for day, grp, _ in latest_partitions}
    if not latest_partitions:
        return unrevised_runs
    previous = (
        store[REVISIONS]
        .read(latest_partitions)
        .select(*outcomes.columns)
        .replace("added", "present", "status")
    )
    changes = outcomes.exceptAll(previous).union(previous.exceptAll(outcomes))
    return unrevised_runs.union(
        map(tuple, changes.select("run_date", "grp").distinct().collect())
    )


def _record_revisions(store: Store, run_time: time) -> None:
    """Write the latest revision's links and audit messages. Earlier revisions were recorded before it was created."""
    revision, runs = get_latest_revision(store)
    outcomes = store[REVISIONS].read((*run, revision) for run in runs)

    def append_messages(status: str) -> None:
        messages = with_audit_messages(
            outcomes.filter(F.col("status") == status), run_time
        )
        AuditLog(store, status, _JOB).append(
            messages, {day for day, _ in runs}, revision
        )

    append_tasks = (
        [partial(append_messages, status) for status in HEADERS] if runs else []
    )
    run_concurrently(store.spark, partial(link_stored_outcomes, store), *append_tasks)


@scratch_scope()
def _ensure_initial_publish(
    store: Store,
    inputs: InputTables,
    scrapes: RawListingSource,
    runs: Sequence[DayAndGroup],
    year: int,
    run_time: time,
) -> None:
    """Store each run's initial delta and publish it using the unedited aliases, unless already done."""

    def store_deltas() -> None:
        if missing_runs := store[DELTAS].missing(runs):
            listings = scrapes.listings(
                get_window_dates(day for day, _ in missing_runs)
            )
            delta = run_delta(
                store, listings, inputs.aliases(), missing_runs, year, scrapes.days()
            )
            store[DELTAS].replace(delta, missing_runs, is_clustered=True)

    run_concurrently(
        store.spark,
        store_deltas,
        lambda: init_link_table(store, inputs["broadcast_links"]),
    )
    publish_runs(
        store,
        store[DELTAS].read(runs),
        inputs["lookup_responses"],
        store[OUTCOMES].missing(runs),
        run_time,
    )


def republish_day_after_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
    run_time: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish a day, resolve it again with the edited aliases, republish it, and return the revised outcomes.

    Earlier snapshots keep their old names, so an edit can also add a row from an earlier day to the delta.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    aliases = inputs.aliases()
    scrapes, tracked_groups, new_aliases = run_concurrently(
        spark,
        lambda: RawListingSource(store, inputs),
        lambda: get_group_names(aliases),
        lambda: edited_aliases(aliases, inputs["alias_edits"]),
    )
    days = scrapes.given_or_latest(run_date)
    scrapes.remember()
    # Edits can create a group or remove all of its competitions; the group is republished in both cases.
    runs = list(
        product(
            days,
            get_group_names(
                Aliases.from_rows(aliases.rows().union(new_aliases.rows())), groups
            ),
        )
    )
    _ensure_initial_publish(
        store,
        inputs,
        scrapes,
        [(day, grp) for day, grp in runs if grp in tracked_groups],
        year,
        run_time,
    )
    replace_snapshots(store, scrapes.listings(days), new_aliases, runs, year)
    revise_runs(store, inputs["lookup_responses"], runs, run_time)
    return (
        store[REVISIONS]
        .read(get_latest_revision_partitions(store, runs))
        .drop("run_date", "revision")
    )
