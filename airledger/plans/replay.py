"""Retry the failed broadcast lookups recorded in the error log.

A log entry contains the teams and the channel, but a lookup also needs the competition and the air date. Those are
recovered from the archived snapshots in the failed run's comparison window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.keys import lookup_key
from airledger.operators.bloom import apply_bloom_filter
from airledger.operators.joins import join_on
from airledger.operators.lookups import parse_latest_responses
from airledger.plans.delta import WINDOW_DAYS
from airledger.plans.links import (
    LINKS,
    NO_RUN,
    REPLAY,
    select_new_links,
    insert_links,
    init_link_table,
    with_null_run,
)
from airledger.plans.outcomes import link_stored_outcomes
from airledger.schemas import LINK
from airledger.session import run_concurrently
from airledger.sources.archive import parse_archived_broadcasts
from airledger.sources.audit_log import parse_entries
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize, scratch_scope
from airledger.sources.store import WHOLE_TABLE, Store, TableSpec

REPLAYED_FAILURES = TableSpec(
    "replayed_failures",
    "failed_on date, channel string, home string, away string, lookup_key string, fixture_id string, status string",
)

_NAME_COLUMNS = ("channel", "home", "away")
_FAILURE_KEY = ("failed_on", *_NAME_COLUMNS)


def extract_logged_failures(entries: DataFrame) -> DataFrame:
    """Return failed lookups, deduplicated by day, channel and teams. A logged addition does not clear a failure."""
    errors = parse_entries(entries).filter("error_code IS NOT NULL")
    return errors.selectExpr("date(logged_at) AS failed_on", *_NAME_COLUMNS).distinct()


def trace_failures(failures: DataFrame, archived: DataFrame) -> DataFrame:
    """Join each failure to every ``lookup_key`` its run may have requested; the key is null if none matches."""
    windowed = failures.selectExpr(
        "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS days_before"
    )
    windowed = windowed.selectExpr(
        *_FAILURE_KEY, "date_sub(failed_on, days_before) AS snapshot_date"
    )
    lookup_keys = (
        archived.join(windowed, ["snapshot_date", *_NAME_COLUMNS])
        .filter("air_date >= failed_on")
        .select(*_FAILURE_KEY, lookup_key().alias("lookup_key"))
        .distinct()
    )
    return failures.join(lookup_keys, list(_FAILURE_KEY), "left")


def _get_lookup_statuses(responses: DataFrame) -> DataFrame:
    """Return each response key's distinct ``live`` fixtures, or one ``postponed`` or ``failing`` row if it has none."""
    parsed = materialize(parse_latest_responses(responses, keep_empty=True))
    live = (
        parsed.filter("status = 'live'")
        .select("lookup_key", "fixture_id", "status")
        .distinct()
    )
    non_live = (
        parsed.groupBy("lookup_key")
        .agg(
            F.expr("bool_or(status = 'live') AS is_live"),
            F.expr("bool_or(status = 'postponed') AS is_postponed"),
        )
        .filter("NOT is_live")
        .selectExpr(
            "lookup_key", "string(NULL)", "IF(is_postponed, 'postponed', 'failing')"
        )
    )
    return live.union(non_live)


def retry_failures(
    failures: DataFrame, responses: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the current lookup result for each traced failure, with one row per live ``fixture_id``.

    ``status`` is ``recovered``, or ``present`` if the pair is already in ``links``. Without a live fixture it is
    ``postponed``, ``failing``, ``unanswered`` (no response for the key) or ``untraced`` (no lookup key).
    """
    filtered_responses = apply_bloom_filter(responses, failures.select("lookup_key"))
    results = join_on(
        failures.filter("lookup_key IS NOT NULL"),
        _get_lookup_statuses(filtered_responses),
        ["lookup_key"],
        "left",
    )
    flagged = join_on(
        results,
        links.select(*LINK).distinct().withColumn("is_link", F.lit(True)),
        LINK,
        "left",
    )
    status = "IF(status = 'live', nvl2(is_link, 'present', 'recovered'), coalesce(status, 'unanswered')) AS status"
    untraced = failures.filter("lookup_key IS NULL").selectExpr(
        *_FAILURE_KEY, "lookup_key", "string(NULL)", "'untraced'"
    )
    return flagged.selectExpr(*_FAILURE_KEY, "lookup_key", "fixture_id", status).union(
        untraced
    )


@scratch_scope()
def replay_failures(
    store: Store,
    entries: DataFrame,
    archived: DataFrame,
    responses: DataFrame,
    links: DataFrame,
) -> None:
    """Retry the logged failures, store the outcomes, and insert the recovered links missing from the link table."""

    def store_outcomes() -> None:
        traced_failures = materialize(
            trace_failures(materialize(extract_logged_failures(entries)), archived)
        )
        store[REPLAYED_FAILURES].replace(
            retry_failures(traced_failures, responses, links)
        )

    run_concurrently(store.spark, store_outcomes, lambda: init_link_table(store, links))
    link_stored_outcomes(store)
    recovered = (
        store[REPLAYED_FAILURES]
        .read()
        .filter("status = 'recovered'")
        .select(*LINK, "failed_on")
    )
    new_links = with_null_run(
        select_new_links(recovered, store[LINKS].read(in_buckets=True), ["failed_on"])
    )
    insert_links(
        store,
        REPLAY,
        new_links,
        [NO_RUN],
        store[REPLAYED_FAILURES].partitions()[WHOLE_TABLE].version,
    )


def replay_error_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry the broadcasts that earlier runs logged as not found, and add links for those that now match."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    archived = parse_archived_broadcasts(inputs.spread("snapshot_files"))
    replay_failures(
        store,
        inputs["audit_entries"],
        archived,
        inputs["lookup_responses"],
        inputs["broadcast_links"],
    )
    return store[REPLAYED_FAILURES].read()
