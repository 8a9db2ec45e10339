"""Tests for post-publish jobs: revisions, submission batches, late-arriving pages and error log replay."""

import csv
from datetime import datetime

import pytest

from airledger.cli import main
from airledger.errors import UnknownBatchError
from airledger.plans.late_pages import reingest_late_pages
from airledger.plans.links import LINKS
from airledger.plans.outcomes import OUTCOMES, REVISIONS
from airledger.plans.replay import replay_error_log
from airledger.plans.republish import republish_day_after_edits
from airledger.plans.resolve import SNAPSHOTS
from airledger.plans.submission import (
    ACKNOWLEDGED,
    acknowledge,
    fetch_batch,
    link_submission_batches,
    pending_batches,
)
from airledger.reports.yields import channel_scrape_yield
from airledger.sources.audit_log import AuditLog
from tests.support import (
    NORTH,
    SimulatedCrash,
    make_alias_tables,
    make_response_body,
    to_multiset,
    december,
    make_guide_html,
    make_listing,
    stop_before,
    to_tuples,
    write_inputs,
)

RUN = (december(15), NORTH)
NOON = datetime(2025, 12, 15, 12)


def make_response(response_id, home, body, air_day=20):
    return response_id, f"Coast Cup_2025-12-{air_day}_{home}_vs_Lake Herons", NOON, body


def make_team_edit(edit_id, source, target):
    return edit_id, NOON, "team", NORTH, "add", source, target


def write_alias_edit_inputs(input_dir):
    """Write inputs where Otters - Herons is found, its reverse is not, and the Ants and Bees need alias edits."""
    titles = ["Otters - Herons", "Ants - Herons", "Herons - Otters", "Bees - Herons"]
    home_teams = ["Bay Otters", "Ash Ants", "Bog Bees"]
    return write_inputs(
        input_dir,
        raw_listings=[
            make_listing(seq, teams=teams) for seq, teams in enumerate(titles)
        ],
        lookup_responses=[
            make_response(response_id, home, make_response_body((home, "no")))
            for response_id, home in enumerate(home_teams)
        ],
        alias_edits=[make_team_edit(1, "Ants", "Ash Ants")],
        **make_alias_tables(),
    )


def test_revision_recovers_from_crashes_and_preserves_earlier_runs(
    spark, store, tmp_path, monkeypatch
):
    def republish():
        outcomes_df = republish_day_after_edits(spark, input_dir, store.root)
        return sorted(
            to_tuples(outcomes_df, "row_no", "home", "status", "newly_in_delta")
        )

    input_dir = write_alias_edit_inputs(tmp_path / "in")
    for stage in ("revised_outcomes/index", "links/index"):
        with stop_before(monkeypatch, stage), pytest.raises(SimulatedCrash):
            republish()
    assert republish() == [
        (0, "Ash Ants", "added", True),
        (1, "Bay Otters", "present", False),
        (2, "Lake Herons", "error", False),
    ]
    assert list(store[REVISIONS].partitions()) == [(*RUN, 1)]
    assert to_multiset(store[OUTCOMES].read(), "home", "status") == {
        ("Bay Otters", "added"): 1,
        ("Lake Herons", "error"): 1,
    }
    assert AuditLog(store, "error").read().count() == 2

    write_inputs(input_dir, alias_edits=[make_team_edit(2, "Bees", "Bog Bees")])
    with stop_before(monkeypatch, "_revision_"), pytest.raises(SimulatedCrash):
        republish()
    assert [status for _, _, status, _ in republish()] == [
        "present",
        "present",
        "added",
        "error",
    ]
    home_teams = ["Bay Otters", "Ash Ants", "Bog Bees"]
    assert to_multiset(store[LINKS].read(), "fixture_id") == {
        (home,): 1 for home in home_teams
    }
    expected_messages = {
        (f"*** {home} vs Lake Herons on One added.",): 1 for home in home_teams
    }
    assert to_multiset(AuditLog(store, "added").read(), "message") == expected_messages

    batches_df = link_submission_batches(spark, input_dir, store.root)
    assert sorted(to_tuples(batches_df, "item_no", "fixture_id")) == list(
        enumerate(home_teams)
    )
    assert store[SNAPSHOTS].read().count() == 4


def test_group_with_removed_competitions_publishes_previous_day_snapshot(
    spark, store, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "in",
        raw_listings=[make_listing(1, day=14), make_listing(2)],
        lookup_responses=[
            make_response(1, "Bay Otters", make_response_body(("7", "no")))
        ],
        alias_edits=[(1, NOON, "comp", NORTH, "remove", "Cup", "Coast Cup")],
        **make_alias_tables(),
    )
    outcomes_df = republish_day_after_edits(
        spark, input_dir, store.root, groups=[NORTH]
    )
    assert to_tuples(outcomes_df, "fixture_id", "status", "newly_in_delta") == [
        ("7", "added", True)
    ]
    assert to_tuples(store[SNAPSHOTS].read(), "snapshot_date") == [(december(14),)]


def test_batch_numbers_are_stable_and_unacknowledged_batches_stay_pending(
    spark, store, tmp_path, monkeypatch
):
    def build_batches():
        batches_df = link_submission_batches(spark, input_dir, store.root, batch_size=2)
        return sorted(
            to_tuples(batches_df, "batch_no", "item_no", "batch_links", "fixture_id")
        )

    response_body = make_response_body(*((fixture_id, "no") for fixture_id in "dcoba"))
    input_dir = write_inputs(
        tmp_path / "in",
        raw_listings=[make_listing(1), make_listing(2, teams="Ants - Herons")],
        lookup_responses=[
            make_response(1, "Bay Otters", response_body),
            make_response(2, "Ash Ants", make_response_body(("e", "no"), ("d", "no"))),
        ],
        broadcast_links=[("o", "One"), ("a", "One")],
        **make_alias_tables(),
    )
    with stop_before(monkeypatch, "submission_manifest/index"), pytest.raises(
        SimulatedCrash
    ):
        build_batches()
    assert pending_batches(store).isEmpty()
    initial_batches = [(0, 0, 2, "d"), (0, 1, 2, "c"), (1, 0, 1, "b")]
    assert build_batches() == initial_batches

    main(["acknowledge", store.root, "2025-12-15", NORTH, "1"])
    partitions_before = store[ACKNOWLEDGED].partitions()
    acknowledge(store, RUN, [1])
    assert store[ACKNOWLEDGED].partitions() == partitions_before
    with pytest.raises(UnknownBatchError):
        acknowledge(store, RUN, [0, 2])

    write_inputs(input_dir, team_aliases=[(NORTH, "Ants", "Ash Ants")])
    assert build_batches() == [*initial_batches, (2, 0, 1, "e")]
    assert to_tuples(pending_batches(store), "batch_no", "batch_links") == [
        (0, 2),
        (2, 1),
    ]
    assert to_tuples(fetch_batch(store, RUN, 0), "edit_url") == [
        (f"https://fixtures.example/edit?e={fixture_id}",) for fixture_id in "dc"
    ]


def test_late_pages_overwrite_only_files_for_affected_day(spark, tmp_path, monkeypatch):
    def make_page(page_id, channel, *items, day=15):
        sections = [
            (f"{air_day} December", (time_text, "Football", "Live", teams, "Cup"))
            for air_day, time_text, teams in items
        ]
        return page_id, december(day), channel, NOON, make_guide_html(*sections)

    def read_times(path):
        with path.open(newline="") as file:
            return [record["time"] for record in csv.DictReader(file)]

    output_dir = tmp_path / "desk"
    write_inputs(tmp_path / "in", comp_aliases=[("Golf", "Open", "Open")])
    input_dir = write_inputs(
        tmp_path / "in",
        raw_listings=[
            make_listing(1, day=14),
            make_listing(2**63 - 1, clock="11:00", teams="Herons - Otters"),
            make_listing(50, clock="10:00"),
        ],
        guide_pages=[
            make_page(4, "late", (20, "14:00", "Otters - Otters")),
            make_page(
                3,
                "late",
                (20, "12:00", "Otters - Herons"),
                (19, "13:00", "Herons - Otters"),
            ),
            make_page(2, "one", (16, "15:00", "Otters - Herons")),
            make_page(1, "unlisted", (16, "16:00", "Otters - Herons")),
            make_page(0, "late", (20, "17:00", "Otters - Herons"), day=16),
        ],
        **make_alias_tables(channels=[("late", "One")]),
    )
    with stop_before(monkeypatch, "_replaced"), pytest.raises(SimulatedCrash):
        reingest_late_pages(spark, input_dir, str(output_dir))
    assert read_times(output_dir / "_logs/scraped_2025_12_15.csv") == ["10:00", "11:00"]
    other_day_mtimes = {
        path: path.stat().st_mtime_ns
        for path in output_dir.glob("**/scraped_2025_12_14*.csv")
    }

    for _ in range(2):
        rows = to_tuples(
            reingest_late_pages(spark, input_dir, str(output_dir)),
            "time_text",
            "from_late_page",
        )
        assert sorted(rows) == [("10:00", False), ("13:00", True), ("14:00", True)]
        assert read_times(output_dir / "_logs/scraped_2025_12_15.csv") == [
            "10:00",
            "11:00",
            "12:00",
            "13:00",
            "14:00",
        ]
        assert read_times(output_dir / NORTH / "logs/scraped_2025_12_15_df.csv") == [
            "13:00",
            "10:00",
            "14:00",
        ]
    assert read_times(output_dir / "Golf/logs/scraped_2025_12_15_df.csv") == []
    assert len(other_day_mtimes) == 3
    assert other_day_mtimes == {
        path: path.stat().st_mtime_ns
        for path in output_dir.glob("**/scraped_2025_12_14*.csv")
    }
    assert not list(output_dir.glob("**/scraped_2025_12_16*"))


def test_error_log_replay_assigns_each_status_without_duplicating_links(
    spark, store, tmp_path, monkeypatch
):
    def make_snapshot_file(day, *home_teams, air_day=20):
        lines = [
            f"2025-12-{air_day},19:30,Football,One,Coast Cup,{home},Lake Herons"
            for home in home_teams
        ]
        return f"desk{air_day}/{NORTH}/logs/scraped_2025_12_{day}_df.csv", "\n".join(
            lines
        )

    def make_error_entry(home):
        return (
            "error",
            "2025-12-15 06:00:00",
            f"*** {home} vs Lake Herons on One cannot be found. Error Code: T ***",
        )

    # The log entries are synthetic test data.
    home_teams = [
        "found",
        "found",
        "off",
        "empty",
        "unasked",
        "too old",
        "too new",
        "aired",
    ]
    bodies_by_home = {
        "found": make_response_body(
            ("1", "no"), ("1", "no"), ("2", "no"), ("3", "yes")
        ),
        "off": make_response_body(("4", "yes")),
    }
    input_dir = write_inputs(
        tmp_path / "in",
        audit_entries=list(map(make_error_entry, home_teams)),
        snapshot_files=[
            make_snapshot_file(12, "too old"),
            make_snapshot_file(13, "found", "off"),
            make_snapshot_file(15, "found", "empty", "unasked"),
            make_snapshot_file(16, "too new"),
            make_snapshot_file(14, "aired", air_day=14),
        ],
        lookup_responses=[
            make_response(response_id, *pair)
            for response_id, pair in enumerate(
                {**bodies_by_home, "empty": make_response_body()}.items()
            )
        ],
        broadcast_links=[("2", "One"), ("2", "One"), ("1", "one")],
    )
    with stop_before(monkeypatch, "/links/index/000000002"), pytest.raises(
        SimulatedCrash
    ):
        replay_error_log(spark, input_dir, store.root)
    assert sorted(
        to_tuples(
            replay_error_log(spark, input_dir, store.root),
            "home",
            "fixture_id",
            "status",
        )
    ) == [
        ("aired", None, "untraced"),
        ("empty", None, "failing"),
        ("found", "1", "recovered"),
        ("found", "2", "present"),
        ("off", None, "postponed"),
        ("too new", None, "untraced"),
        ("too old", None, "untraced"),
        ("unasked", None, "unanswered"),
    ]
    write_inputs(
        input_dir,
        lookup_responses=[make_response(9, "unasked", make_response_body(("5", "no")))],
    )
    replay_error_log(spark, input_dir, store.root)
    links = sorted(to_tuples(store[LINKS].read(), "fixture_id", "channel"))
    assert links == [("1", "One"), ("1", "one"), ("2", "One"), ("5", "One")]


def test_channel_yield_counts_exclusive_contributions(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        raw_listings=[
            make_listing(1, day=14),
            make_listing(2),
            make_listing(3, day=21),
            make_listing(4, channel="mirror"),
            make_listing(5, channel="two"),
            make_listing(6, day=16, channel="two", teams="Ants - Herons"),
        ],
        lookup_responses=[
            make_response(response_id, home, make_response_body((home, "no")))
            for response_id, home in enumerate(["Bay Otters", "Ash Ants"])
        ],
        **make_alias_tables(
            channels=[("mirror", "One"), ("two", "Two"), ("idle", None)],
            teams=[("Ants", "Ash Ants")],
        ),
    )
    assert sorted(to_tuples(channel_scrape_yield(spark, input_dir))) == [
        ("idle", 0, 0, 0, 0, None),
        ("mirror", 1, 1, 0, 0, december(15)),
        ("one", 3, 1, 0, 0, december(15)),
        ("two", 2, 2, 2, 1, december(16)),
    ]
