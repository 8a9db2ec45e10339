"""Tests that every link added by any job is batched exactly once, despite crashes and reruns."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from airledger.cli import main
from airledger.plain_sql import load_plain_sql
from airledger.plans.backfill import backfill_links
from airledger.plans.daily import daily_run
from airledger.plans.links import (
    BACKFILL,
    DAILY,
    INITIAL,
    LINKS,
    NO_RUN,
    REPLAY,
    get_changes_since,
)
from airledger.plans.publish import publish_links
from airledger.plans.replay import replay_error_log
from airledger.plans.republish import republish_day_after_edits
from airledger.plans.submission import (
    BATCHES,
    get_last_batched_version,
    fetch_batch,
    hand_over,
    hand_over_new_links,
    link_submission_batches,
    pending_batches,
)
from tests.page_tree import compute_pending_listings
from tests.support import (
    NORTH,
    SimulatedCrash,
    make_alias_tables,
    make_response_body,
    to_multiset,
    december,
    connect_duckdb,
    make_guide_html,
    make_listing,
    query_multiset,
    stop_before,
    to_tuples,
    write_inputs,
)

NOON = datetime(2025, 12, 15, 12)

FIRST_BATCHES = [
    (BACKFILL, december(15), NORTH, 0, 0, "z", "One"),
    (BACKFILL, december(15), NORTH, 0, 1, "y", "One"),
    (BACKFILL, december(15), NORTH, 1, 0, "x", "One"),
    (DAILY, december(16), NORTH, 0, 0, "n", "One"),
    (REPLAY, None, None, 0, 0, "r", "One"),
    (REPLAY, None, None, 0, 1, "s", "One"),
]


@pytest.fixture
def folder(tmp_path):
    """Write inputs for a logged failure, a scraped day and a pending day. Consecutive jobs' lookups share a fixture."""
    fixture_ids_by_home = {
        "Old Owls": "sr",
        "Bay Otters": "zyrx",
        "Ash Ants": "xn",
        "Bog Bees": "bn",
        "Cliff Crows": "c",
    }
    items = [
        ("19:30", "Football", "Live", f"{home} - Herons", "Cup")
        for home in ("Ants", "Bees", "Crows")
    ]
    # Synthetic log line.
    error_message = (
        "*** Old Owls vs Lake Herons on One cannot be found. Error Code: T ***"
    )
    snapshot_csv = "2025-12-20,19:30,Football,One,Coast Cup,Old Owls,Lake Herons"
    return write_inputs(
        tmp_path / "in",
        audit_entries=[("error", "2025-12-08 06:00:00", error_message)],
        snapshot_files=[(f"desk/{NORTH}/logs/scraped_2025_12_08_df.csv", snapshot_csv)],
        raw_listings=[make_listing(1)],
        guide_pages=[
            (1, december(16), "one", NOON, make_guide_html(("20 December", *items)))
        ],
        lookup_responses=[
            (
                response_id,
                f"Coast Cup_2025-12-20_{home}_vs_Lake Herons",
                NOON,
                make_response_body(*((fixture_id, "no") for fixture_id in ids)),
            )
            for response_id, (home, ids) in enumerate(fixture_ids_by_home.items())
        ],
        broadcast_links=[("old", "One")],
        **make_alias_tables(teams=[("Ants", "Ash Ants")]),
    )


def get_batch_file_mtimes(store):
    paths = (
        Path(url.removeprefix("file://")) for url in store[BATCHES].read().inputFiles()
    )
    return {path: path.stat().st_mtime_ns for path in paths}


def test_crashes_between_insert_and_batching_do_not_lose_or_duplicate_links(
    spark, store, folder, monkeypatch
):
    def run():
        return hand_over_new_links(spark, folder, store.root, batch_size=2)

    crash_points = {
        "submission_batches/index/000000001": 0,
        "submission_manifest/index/000000002": 1,
        "/audit/added": 3,
    }
    for path_part, expected_pending in crash_points.items():
        with stop_before(monkeypatch, path_part), pytest.raises(SimulatedCrash):
            run()
        assert pending_batches(store).count() == expected_pending
    assert to_multiset(run()) == Counter(FIRST_BATCHES)
    assert get_changes_since(store, get_last_batched_version(store)).links.isEmpty()

    main(["acknowledge", store.root, "-", "-", "0", "--job", REPLAY])
    main(["acknowledge", store.root, "2025-12-15", NORTH, "0", "--job", BACKFILL])
    assert to_tuples(pending_batches(store), "job", "batch_no", "batch_links") == [
        (BACKFILL, 1, 1),
        (DAILY, 0, 1),
    ]
    assert to_tuples(fetch_batch(store, NO_RUN, 0, REPLAY), "fixture_id") == [
        ("r",),
        ("s",),
    ]


def test_republishing_ingested_day_appends_new_batches(spark, store, folder):
    hand_over_new_links(spark, folder, store.root, batch_size=2)
    original_mtimes = get_batch_file_mtimes(store)

    write_inputs(folder, team_aliases=[(NORTH, "Bees", "Bog Bees")])
    republished_df = link_submission_batches(
        spark, folder, store.root, run_date=december(16)
    )
    assert sorted(to_tuples(republished_df, "batch_no", "fixture_id")) == [
        (0, "n"),
        (1, "b"),
    ]

    write_inputs(
        folder, alias_edits=[(1, NOON, "team", NORTH, "add", "Crows", "Cliff Crows")]
    )
    existing_link_files = set(store[LINKS].read().inputFiles())
    republish_day_after_edits(spark, folder, store.root, run_date=december(16))
    assert existing_link_files.isdisjoint(
        get_changes_since(store, get_last_batched_version(store)).links.inputFiles()
    )
    main(["hand-over", store.root])

    new_batches = [
        (DAILY, december(16), NORTH, 1, 0, "b", "One"),
        (DAILY, december(16), NORTH, 2, 0, "c", "One"),
    ]
    assert to_multiset(
        hand_over_new_links(spark, folder, store.root, batch_size=2)
    ) == Counter([*FIRST_BATCHES, *new_batches])
    assert original_mtimes.items() < get_batch_file_mtimes(store).items()
    added_df = store[LINKS].read().filter(f"job != '{INITIAL}'")
    assert to_multiset(added_df, "fixture_id") == to_multiset(
        store[BATCHES].read(), "fixture_id"
    )


@pytest.mark.parametrize(
    "other_job, its_own", [(backfill_links, []), (replay_error_log, [(REPLAY, "s")])]
)
def test_other_job_does_not_claim_links_of_interrupted_run(
    spark, store, folder, monkeypatch, other_job, its_own
):
    with (
        stop_before(monkeypatch, "/links/index/000000002"),
        pytest.raises(SimulatedCrash),
    ):
        publish_links(spark, folder, store.root)
    other_job(spark, folder, store.root)
    hand_over(store)
    publish_links(spark, folder, store.root)
    hand_over(store)
    assert to_multiset(store[BATCHES].read(), "job", "fixture_id") == Counter(
        [(DAILY, fixture_id) for fixture_id in "zyrx"] + its_own
    )


def test_daily_run_does_not_claim_links_of_interrupted_republish(
    spark, store, folder, monkeypatch
):
    edit = (1, NOON, "team", NORTH, "add", "Ants II", "Ash Ants")
    unmatched_listing = make_listing(2, teams="Ants II - Herons")
    write_inputs(
        folder,
        raw_listings=[unmatched_listing],
        alias_edits=[edit],
        team_aliases=[(NORTH, "Bees", "Bog Bees")],
    )
    with (
        stop_before(monkeypatch, "/links/index/000000003"),
        pytest.raises(SimulatedCrash),
    ):
        republish_day_after_edits(spark, folder, store.root)
    daily_run(spark, folder, store.root)
    republish_day_after_edits(spark, folder, store.root, run_date=december(15))
    hand_over(store)
    assert to_multiset(store[BATCHES].read(), "fixture_id") == Counter(
        (fixture_id,) for fixture_id in "zyrxnb"
    )


def compute_batches_in_sql(input_dir):
    """Compute the expected batches in DuckDB: replay and backfill first, then each pending day published separately."""
    connection = connect_duckdb(input_dir)
    listings = sorted(compute_pending_listings(input_dir), key=lambda row: row[:2])
    batches = query_multiset(connection, "hand_over_without_pending_days")
    connection.sql(
        f"INSERT INTO broadcast_links SELECT fixture_id, channel FROM ({load_plain_sql('hand_over_without_pending_days')})"
    )
    pending_days = connection.sql(
        "SELECT snapshot_date FROM guide_pages EXCEPT SELECT snapshot_date FROM raw_listings"
    )
    for (day,) in sorted(pending_days.fetchall()):
        rows = [
            (seq, *row[2:], None)
            for seq, row in enumerate(listings, start=2**62)
            if row[2] == day
        ]
        connection.executemany(
            "INSERT INTO raw_listings VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", rows
        )
        for *batch, _, fixture_id, channel, _ in query_multiset(
            connection, "link_submission_batches"
        ):
            batches[DAILY, *batch, fixture_id, channel] += 1
            connection.execute(
                "INSERT INTO broadcast_links VALUES (?, ?)", [fixture_id, channel]
            )
    return batches


def test_batches_from_all_jobs_match_plain_sql(spark, awkward_dir):
    expected = compute_batches_in_sql(awkward_dir)
    assert {job for job, *_ in expected} >= {BACKFILL, DAILY}
    assert to_multiset(hand_over_new_links(spark, awkward_dir)) == expected
