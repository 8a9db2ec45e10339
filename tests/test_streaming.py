"""Test that each stream handles out-of-order input across several files and recovers from a mid-batch failure."""

import random
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.operators.aliases import Aliases
from airledger.plans.backfill import compute_all_deltas
from airledger.plans.delta import backfill_deltas
from airledger.plans.resolve import SNAPSHOTS
from airledger.schemas import INPUT_TABLES
from airledger.sources.inputs import InputTables
from airledger.streaming import alias_edits, listings, pages, responses
from tests.page_tree import parse_html_listings
from tests.support import (
    NORTH,
    make_alias_tables,
    aliases,
    make_arrow_table,
    to_multiset,
    december,
    connect_duckdb,
    make_listing,
    read_table,
    query_multiset,
    stop_before,
    to_tuples,
    write_inputs,
)


@pytest.fixture
def static(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Feed tables to a stream in three chunks, replaying the first after it completes and failing the second mid-batch."""

    def run(start_query, table_names, crash_path):
        rows_by_table = {name: read_table(awkward_dir, name) for name in table_names}
        for rows in rows_by_table.values():
            random.Random(5).shuffle(rows)

        def write_chunk(index):
            write_inputs(
                tmp_path / "landing",
                **{name: rows[index::3] for name, rows in rows_by_table.items()},
            )

        def run_query():
            start_query(
                *(
                    InputTables(spark, tmp_path / "landing").stream(
                        name, files_per_batch=1
                    )
                    for name in table_names
                )
            ).awaitTermination()

        write_chunk(0)
        run_query()
        for commit_file in list(tmp_path.glob("store/progress/*/commits/*0*")):
            commit_file.unlink()
        run_query()
        write_chunk(1)
        with stop_before(monkeypatch, crash_path), pytest.raises(
            StreamingQueryException
        ):
            run_query()
        write_chunk(2)
        run_query()

    return run


def test_page_stream_matches_reference_parser(store, static, deliver, awkward_dir):
    deliver(
        lambda stream: pages.ingest_arriving_pages(
            store, stream, static["channel_aliases"]
        ),
        ["guide_pages"],
        "/index/",
    )
    known_channels = {
        source for source, _ in read_table(awkward_dir, "channel_aliases")
    }
    distinct_pages = {
        (day, channel, html)
        for _, day, channel, _, html in read_table(awkward_dir, "guide_pages")
        if channel in known_channels
    }
    expected = Counter(
        (day, channel, *row)
        for day, channel, html in distinct_pages
        for row in parse_html_listings(html)
    )
    assert to_multiset(pages.streamed_listings(store)) == expected
    assert to_multiset(pages.stream_ingest_pages(store.spark, awkward_dir)) == expected


def test_delta_stream_matches_reference(store, static, deliver, awkward_dir):
    deliver(
        lambda stream: listings.stream_delta_updates(store, stream, static.aliases()),
        ["raw_listings"],
        "/live_deltas/",
    )
    assert to_multiset(store[listings.LIVE_DELTAS].read()) == query_multiset(
        connect_duckdb(awkward_dir), "stream_daily_delta"
    )
    assert to_multiset(store[SNAPSHOTS].read()) == query_multiset(
        connect_duckdb(awkward_dir), "resolve_snapshots"
    )


def test_delta_stream_with_alias_edits_matches_reference(
    store, static, deliver, awkward_dir
):
    table_names = ["raw_listings", "alias_edits"]
    deliver(
        lambda *streams: alias_edits.stream_with_alias_edits(
            store, *streams, static.aliases()
        ),
        table_names,
        "/live_deltas/",
    )
    assert to_multiset(store[listings.LIVE_DELTAS].read()) == query_multiset(
        connect_duckdb(awkward_dir), "stream_alias_refresh"
    )
    assert to_multiset(store[SNAPSHOTS].read()) == query_multiset(
        connect_duckdb(awkward_dir), "resolve_as_of_edits"
    )


def test_new_broadcast_stream_matches_reference(store, static, deliver, awkward_dir):
    deliver(
        lambda stream: listings.stream_new_broadcasts(store, stream, static.aliases()),
        ["raw_listings"],
        "/index/",
    )
    announcements = to_tuples(listings.announcements(store))
    connection = connect_duckdb(awkward_dir)
    assert Counter(row[:-1] for row in announcements) == Counter(
        row[:-1] for row in query_multiset(connection, "stream_first_sightings")
    )
    candidates = {
        (grp, air_date, *row[-4:], seq)
        for grp, snapshot_date, seq, air_date, *row in query_multiset(
            connection, "listing_candidates"
        )
        if air_date >= snapshot_date
    }
    assert set(announcements) <= candidates


def test_silent_channel_stream_matches_reference(store, deliver, awkward_dir):
    deliver(
        lambda stream: listings.monitor_silent_channels(store, stream),
        ["raw_listings"],
        "/silences/",
    )
    assert to_multiset(store[listings.SILENCES].read()) == query_multiset(
        connect_duckdb(awkward_dir), "stream_silent_channels"
    )


def test_link_stream_matches_reference(store, static, deliver, awkward_dir):
    pending_df = compute_all_deltas(static)
    links_df = static["broadcast_links"]
    deliver(
        lambda stream: responses.link_arriving_responses(store, stream, pending_df),
        ["lookup_responses"],
        "/offered_links/",
    )
    assert to_multiset(responses.get_new_links(store, links_df)) == query_multiset(
        connect_duckdb(awkward_dir), "stream_publish_links"
    )


def test_request_response_join_matches_reference(store, static, deliver, awkward_dir):
    table_names = ["raw_listings", "lookup_responses"]
    deliver(
        lambda *streams: responses.match_requests(store, *streams, static.aliases()),
        table_names,
        "/unanswered_requests/",
    )
    assert to_multiset(responses.read_stored_matches(store)) == query_multiset(
        connect_duckdb(awkward_dir), "stream_lookup_matches"
    )


def test_error_rate_stream_matches_reference(store, deliver, awkward_dir):
    deliver(
        lambda stream: responses.stream_error_counts(store, stream),
        ["lookup_responses"],
        "/index/",
    )
    assert to_multiset(
        store[responses.ERROR_RATES].read().drop("day")
    ) == query_multiset(connect_duckdb(awkward_dir), "stream_lookup_error_rates")


def test_batch_and_stream_read_date_partitioned_listings(
    spark, static, awkward_dir, tmp_path
):
    static["raw_listings"].write.partitionBy("snapshot_date").parquet(
        str(tmp_path / "raw_listings.parquet")
    )
    folder = write_inputs(
        tmp_path,
        **{name: read_table(awkward_dir, name) for name in make_alias_tables()},
    )
    expected = query_multiset(connect_duckdb(awkward_dir), "stream_daily_delta")
    assert to_multiset(backfill_deltas(spark, folder).drop("row_no")) == expected
    assert to_multiset(listings.stream_daily_delta(spark, folder)) == expected


def test_late_row_empties_stored_delta(spark, store, tmp_path):
    def ingest_and_get_delta_days(row):
        stream = InputTables(
            spark, write_inputs(tmp_path / "landing", raw_listings=[row])
        ).stream("raw_listings")
        listings.stream_delta_updates(store, stream, aliases(spark)).awaitTermination()
        return [
            run_date.day
            for (run_date,) in to_tuples(store[listings.LIVE_DELTAS].read(), "run_date")
        ]

    assert ingest_and_get_delta_days(make_listing(2, day=16)) == [16]
    assert ingest_and_get_delta_days(make_listing(1, day=14)) == [14]


def test_late_row_rewrites_only_its_group_partition(spark, store, tmp_path):
    combined_aliases = Aliases.from_rows(
        aliases(spark).rows().union(aliases(spark, grp="Golf").rows())
    )
    for rows in (
        [make_listing(1), make_listing(2, day=16), make_listing(3, sport="Golf")],
        [make_listing(4, day=16, sport="Golf")],
    ):
        stream = InputTables(
            spark, write_inputs(tmp_path / "landing", raw_listings=rows)
        ).stream("raw_listings")
        listings.stream_delta_updates(
            store, stream, combined_aliases
        ).awaitTermination()
    for spec in (SNAPSHOTS, listings.LIVE_DELTAS):
        rewritten = [
            partition
            for partition, metadata in store[spec].partitions().items()
            if metadata.version > 1
        ]
        assert rewritten == [(december(16), "Golf")]


def test_inactivity_gap_opens_closes_and_is_retracted_by_late_row(
    spark, store, tmp_path
):
    start = datetime(2025, 12, 1)

    def ingest_and_get_gaps(*arrivals):
        rows = [
            (*make_listing(1, channel=channel)[:-1], start + timedelta(hours=hours))
            for channel, hours in arrivals
        ]
        stream = InputTables(
            spark, write_inputs(tmp_path / "landing", raw_listings=rows)
        ).stream("raw_listings")
        listings.monitor_silent_channels(store, stream).awaitTermination()
        return to_tuples(store[listings.SILENCES].read())

    assert ingest_and_get_gaps(("one", 0), ("two", 40)) == [
        ("one", start, None, 40 * 60)
    ]
    assert ingest_and_get_gaps(("one", 72)) == [
        ("one", start, start + timedelta(3), 72 * 60)
    ]
    assert ingest_and_get_gaps(("one", 36)) == []


@contextmanager
def feeding(query, folder):
    """Yield a function that appends rows to the tables in `folder` and waits for the running query to process them."""

    def append_and_process(**tables):
        for name, rows in tables.items():
            staging_path = folder / "draft.parquet"
            pq.write_table(make_arrow_table(INPUT_TABLES[name], rows), staging_path)
            staging_path.rename(folder / f"{name}.parquet/{uuid.uuid4().hex}.parquet")
        query.processAllAvailable()

    try:
        yield append_and_process
    finally:
        query.stop()


def test_running_stream_processes_files_on_arrival(spark, store, tmp_path):
    stream = InputTables(spark, write_inputs(tmp_path / "landing")).stream(
        "raw_listings"
    )
    query = listings.stream_new_broadcasts(
        store, stream, aliases(spark), every="1 second"
    )
    with feeding(query, tmp_path / "landing") as append_and_process:
        append_and_process(raw_listings=[make_listing(2)])
        append_and_process(
            raw_listings=[
                make_listing(1, day=14),
                make_listing(3, heading="21 December"),
            ]
        )
    assert sorted(to_tuples(store[listings.ANNOUNCEMENTS].read(), "seq")) == [
        (2,),
        (3,),
    ]


def homes(store):
    return sorted(
        to_tuples(
            store[SNAPSHOTS].read().selectExpr("day(snapshot_date)", "grp", "home")
        )
    )


def test_running_stream_reloads_aliases_for_each_batch(spark, store, tmp_path):
    inputs = InputTables(
        spark,
        write_inputs(
            tmp_path / "landing", raw_listings=[make_listing(1)], **make_alias_tables()
        ),
    )
    query = listings.stream_delta_updates(
        store, inputs.stream("raw_listings"), inputs.aliases, every="1 second"
    )
    with feeding(query, tmp_path / "landing") as append_and_process:
        append_and_process()
        write_inputs(inputs.folder, **make_alias_tables(grp="Golf"))
        write_inputs(inputs.folder, team_aliases=[(NORTH, "Otters", "Sea Otters")])
        append_and_process(
            raw_listings=[
                make_listing(2, day=16),
                make_listing(3, day=16, sport="Golf"),
            ]
        )
    expected_new_rows = [
        (16, NORTH, "Bay Otters"),
        (16, NORTH, "Sea Otters"),
        (16, "Golf", "Bay Otters"),
    ]
    assert homes(store) == [(15, NORTH, "Bay Otters"), *expected_new_rows]


def test_alias_edits_between_batches_create_group_and_rewrite_only_later_days(
    spark, store, tmp_path
):
    def make_edit(edit_id, day, kind, grp, *change):
        return edit_id, datetime(2025, 12, day, 12), kind, grp, *change

    def get_partition_versions():
        return {
            (day.day, grp): metadata.version
            for (day, grp), metadata in store[SNAPSHOTS].partitions().items()
        }

    rename_edits = [
        make_edit(1, 15, "team", NORTH, "remove", "Otters", "Bay Otters"),
        make_edit(2, 15, "team", NORTH, "add", "Otters", "Sea Otters"),
    ]
    new_group_edits = [make_edit(3, 15, "comp", "Golf", "add", "Cup", "Open")]
    new_group_edits += [
        make_edit(n, 15, "team", "Golf", "add", name, name)
        for n, name in enumerate(["Otters", "Herons"], 4)
    ]
    folder = write_inputs(
        tmp_path / "landing",
        raw_listings=[make_listing(1), make_listing(2, sport="Golf")],
        alias_edits=rename_edits,
    )
    streams = map(InputTables(spark, folder).stream, ("raw_listings", "alias_edits"))
    query = alias_edits.stream_with_alias_edits(
        store, *streams, aliases(spark), every="1 second"
    )
    with feeding(query, tmp_path / "landing") as append_and_process:
        append_and_process(
            raw_listings=[
                make_listing(3, day=16),
                make_listing(4, day=16, sport="Golf"),
            ]
        )
        expected_after_rename = [(15, NORTH, "Bay Otters"), (16, NORTH, "Sea Otters")]
        versions_before = get_partition_versions()
        assert homes(store) == expected_after_rename

        append_and_process(alias_edits=[*new_group_edits, *rename_edits])
        assert homes(store) == [*expected_after_rename, (16, "Golf", "Otters")]
        assert dict(
            get_partition_versions().items() - versions_before.items()
        ).keys() == {(16, "Golf")}

        append_and_process(
            alias_edits=[make_edit(6, 15, "comp", "Golf", "remove", "Cup", "Open")]
        )
    assert homes(store) == expected_after_rename
    delta_rows = to_tuples(
        store[listings.LIVE_DELTAS].read().selectExpr("day(run_date)", "home")
    )
    assert sorted(delta_rows) == [
        (15, "Bay Otters"),
        (16, "Bay Otters"),
        (16, "Sea Otters"),
    ]
