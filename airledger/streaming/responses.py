"""Streaming jobs over fixture search responses: link publishing, request matching and outage detection."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.keys import lookup_key
from airledger.operators.aliases import Aliases
from airledger.operators.dedup import keep_first
from airledger.operators.joins import deal_out, join_on
from airledger.operators.lookups import (
    BAD_JSON,
    MISSING_KEY,
    NOT_FOUND,
    parse_responses,
)
from airledger.plans.backfill import compute_all_deltas
from airledger.plans.catalogue import parse_and_quarantine
from airledger.plans.links import find_missing_links
from airledger.plans.resolve import candidates
from airledger.schemas import LINK
from airledger.session import run_concurrently
from airledger.sources.batches import BatchTable, build_batch_spec
from airledger.sources.inputs import InputTables, collect_distinct_values, spread
from airledger.sources.scratch import materialize
from airledger.sources.store import Store, TableSpec
from airledger.streaming.runner import start

CANDIDATE_LINKS = build_batch_spec(
    "offered_links",
    "fixture_id string, channel string, response_id bigint, fetched_at timestamp_ntz",
)
_RESPONSE_ORDER = ("fetched_at", "response_id")

_REQUEST_COLUMNS = ("seq", "lookup_key", "landed_at")
_RESPONSE_COLUMNS = ("response_id", "lookup_key", "fetched_at")
_REQUEST_SCHEMA = "day date, seq bigint, lookup_key string, landed_at timestamp_ntz"
SEEN_REQUESTS = build_batch_spec("seen_requests", _REQUEST_SCHEMA, "day")
SEEN_RESPONSES = build_batch_spec(
    "seen_responses",
    "day date, response_id bigint, lookup_key string, fetched_at timestamp_ntz",
    "day",
)
MATCHES = build_batch_spec(
    "lookup_matches",
    f"{_REQUEST_SCHEMA}, response_id bigint, fetched_at timestamp_ntz",
    "day",
)
UNANSWERED_REQUESTS = TableSpec("unanswered_requests", _REQUEST_SCHEMA, ("day",))

COUNTED_RESPONSES = build_batch_spec(
    "counted_responses", "day date, response_id bigint", "day"
)
ERROR_RATES = TableSpec(
    "lookup_error_rates",
    "day date, period_start timestamp_ntz, responses bigint, bad_json bigint, missing_key bigint, not_found bigint,"
    " outage boolean",
    ("day",),
)


def _get_candidate_links_table(store: Store) -> BatchTable:
    return BatchTable(
        store[CANDIDATE_LINKS], lambda df: keep_first(df, LINK, _RESPONSE_ORDER)
    )


def link_arriving_responses(
    store: Store, responses: DataFrame, pending_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Link live fixtures in incoming responses to the channels of pending broadcasts with the same lookup key.

    Links are deduplicated, attributed to their earliest response regardless of arrival order, and never removed.
    """
    pending_df = materialize(
        pending_df.select(lookup_key().alias("lookup_key"), "channel").distinct()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        live_df = parse_and_quarantine(store, spread(batch_df)).filter(
            "status = 'live'"
        )
        # Deduplicate before the join to avoid fan-out on keys with many responses and many channels.
        dedup_keys = ["lookup_key", "fixture_id"]
        links = join_on(
            pending_df,
            keep_first(
                live_df.select(*dedup_keys, *_RESPONSE_ORDER),
                dedup_keys,
                _RESPONSE_ORDER,
            ),
            ["lookup_key"],
        )
        _get_candidate_links_table(store).append(
            keep_first(links.drop("lookup_key"), LINK, _RESPONSE_ORDER), batch_id
        )

    return start(responses, store, "publish_links", process_batch, every)


def get_new_links(store: Store, existing_links: DataFrame) -> DataFrame:
    """Return streamed links that are not in ``existing_links``. Filtering on read avoids a full scan in every batch."""
    return find_missing_links(_get_candidate_links_table(store).read(), existing_links)


def _join_responses(
    requests: DataFrame, responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join requests to responses with the same lookup key fetched less than 24 hours before or after.

    The day is part of the join key, so a recurring lookup key doesn't generate pairs across distant dates.
    """
    exploded_responses = responses.selectExpr(
        "explode(array(day - 1, day, day + 1)) AS near_day",
        "lookup_key AS answered_key",
        "response_id",
        "fetched_at",
    )
    condition = F.expr(
        "lookup_key = answered_key AND day = near_day AND abs(fetched_at - landed_at) < INTERVAL 24 HOURS"
    )
    return requests.join(exploded_responses, condition, how).drop(
        "near_day", "answered_key"
    )


def _include_adjacent_days(days: list[date]) -> set[date]:
    return {day + timedelta(offset) for day in days for offset in (-1, 0, 1)}


def match_requests(
    store: Store,
    listings: DataFrame,
    responses: DataFrame,
    aliases: Aliases,
    year: int = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Join lookup requests for upcoming listings to their responses, storing unmatched requests separately.

    Spark's stream-stream outer join requires watermarks, which drop late rows and delay the most recent ones.
    Instead, both sides are logged by day, and each batch is joined to the other side's same and adjacent days.
    """
    request_stream = (
        candidates(listings, aliases, year)
        .filter("air_date >= snapshot_date")
        .withColumn("lookup_key", lookup_key())
    )
    events = request_stream.select(*_REQUEST_COLUMNS).unionByName(
        responses.select(*_RESPONSE_COLUMNS), allowMissingColumns=True
    )
    request_log = BatchTable(store[SEEN_REQUESTS])
    response_log = BatchTable(store[SEEN_RESPONSES])
    match_log = BatchTable(store[MATCHES])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(
            "day", F.to_date(F.coalesce("landed_at", "fetched_at"))
        )
        # Lookup keys dominate the data size, so clustering by key improves compression in later shuffles and files.
        batch_df = materialize(
            deal_out(batch_df, "lookup_key")
            .distinct()
            .sortWithinPartitions("lookup_key", "day", "seq")
        )
        days = _include_adjacent_days(collect_distinct_values(batch_df, "day"))
        old_requests = request_log.before(batch_id, days)
        old_responses = response_log.before(batch_id, days)
        new_requests = batch_df.filter("seq IS NOT NULL").select(
            "day", *_REQUEST_COLUMNS
        )
        new_responses = (
            batch_df.filter("seq IS NULL")
            .select("day", *_RESPONSE_COLUMNS)
            .join(old_responses, "response_id", "left_anti")
        )
        joined_df = materialize(
            _join_responses(
                new_requests, old_responses.unionByName(new_responses), "left"
            )
        )
        matches = joined_df.filter("fetched_at IS NOT NULL").unionByName(
            _join_responses(old_requests, new_responses)
        )
        run_concurrently(
            store.spark,
            lambda: request_log.append(
                new_requests, batch_id, days, has_full_tasks=True
            ),
            lambda: response_log.append(
                new_responses, batch_id, days, has_full_tasks=True
            ),
            lambda: match_log.append(matches, batch_id, days, has_full_tasks=True),
        )
        pending_df = (
            store[UNANSWERED_REQUESTS]
            .read(days)
            .join(match_log.of(batch_id, days), ["seq", "lookup_key"], "left_anti")
        )
        pending_df = pending_df.join(new_requests, new_requests.columns, "left_anti")
        unmatched_df = joined_df.filter("fetched_at IS NULL").select(
            *new_requests.columns
        )
        store[UNANSWERED_REQUESTS].replace(
            unmatched_df.unionByName(pending_df), days, has_full_tasks=True
        )

    return start(events, store, "lookup_matches", process_batch, every)


def read_stored_matches(store: Store) -> DataFrame:
    """Return all request-response matches, plus unmatched requests with null response columns."""
    requests = (
        BatchTable(store[MATCHES])
        .read()
        .unionByName(store[UNANSWERED_REQUESTS].read(), allowMissingColumns=True)
    )
    return requests.select(
        "seq", "lookup_key", "response_id", "landed_at", "fetched_at"
    )


def stream_error_counts(
    store: Store, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain response and error counts over one-hour windows that slide every 15 minutes.

    Each response is counted once in each of its event-time windows, regardless of duplicate or late delivery.
    A batch is deduplicated only against the response IDs stored for the days it covers.
    """
    table = store[ERROR_RATES]
    counted_log = BatchTable(store[COUNTED_RESPONSES])
    error_codes = {
        "bad_json": BAD_JSON,
        "missing_key": MISSING_KEY,
        "not_found": NOT_FOUND,
    }
    flags = [
        F.expr(f"max(bigint(error_code <=> '{code}')) AS {name}")
        for name, code in error_codes.items()
    ]

    def aggregate_counts(df: DataFrame) -> DataFrame:
        totals = df.groupBy("period_start").agg(
            *(F.sum(name).alias(name) for name in ("responses", *error_codes))
        )
        return totals.selectExpr(
            "*", "date(period_start) AS day", "2 * bad_json > responses AS outage"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_values(
            batch_df.selectExpr("date(fetched_at) AS day"), "day"
        )
        flagged_df = (
            parse_responses(spread(batch_df), keep_empty=True)
            .groupBy("response_id", "fetched_at")
            .agg(*flags)
        )
        new_df = materialize(
            flagged_df.join(
                counted_log.before(batch_id, days), "response_id", "left_anti"
            )
        )
        counted_log.append(
            new_df.withColumn("day", F.to_date("fetched_at")), batch_id, days
        )

        period_start = F.window("fetched_at", "1 hour", "15 minutes")["start"]
        counts = materialize(
            aggregate_counts(
                new_df.select(
                    "*", period_start.alias("period_start"), F.lit(1).alias("responses")
                )
            )
        )
        label = f"batch {batch_id}"
        if all(entry.label != label for entry in table.partitions().values()):
            table.upsert(counts, aggregate_counts, label)

    return start(responses, store, "lookup_error_rates", process_batch, every)


def stream_publish_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Join streamed search responses to all deltas and return the new links, each with its earliest response."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    pending_df = compute_all_deltas(inputs, year, groups)
    link_arriving_responses(
        store, inputs.stream("lookup_responses"), pending_df
    ).awaitTermination()
    return get_new_links(store, inputs["broadcast_links"])


def stream_lookup_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Stream listings and responses and return each request's responses within 24 hours, or nulls if unmatched."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    listings = inputs.stream("raw_listings")
    responses = inputs.stream("lookup_responses")
    match_requests(
        store, listings, responses, inputs.aliases(groups), year
    ).awaitTermination()
    return read_stored_matches(store)


def stream_lookup_error_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the search responses and return error counts per one-hour sliding window, with outages flagged."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    stream_error_counts(store, inputs.stream("lookup_responses")).awaitTermination()
    return store[ERROR_RATES].read().drop("day")
