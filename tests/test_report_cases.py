"""Example-based tests for the boundary conditions of report rules."""

from datetime import datetime

from airledger.plans.alias_edits import build_alias_history
from airledger.plans.resolve import candidates, resolve
from airledger.plans.schedule import listing_spans
from airledger.reports.aliases import lint
from airledger.reports.changes import (
    compute_late_arrival_effects,
    detect_schedule_changes,
)
from airledger.reports.links import find_recoverable_lookups, find_lookups_to_retry
from airledger.reports.opponents import (
    find_partially_matched_listings,
    match_by_opponent,
)
from airledger.reports.schedule import find_slot_clashes
from airledger.reports.scrapes import detect_volume_drops
from airledger.reports.teams import resolve_alias_chains, infer_groups_from_opponents
from airledger.schemas import SNAPSHOT_SCHEMA
from tests.support import (
    NORTH,
    aliases,
    make_response_body,
    december,
    make_df,
    make_listing,
    make_snapshot_row,
    to_tuples,
)


def snapshots(spark, *rows):
    return make_df(spark, SNAPSHOT_SCHEMA, rows)


def test_classifies_schedule_changes_across_missing_day(spark):
    snapshots_df = snapshots(
        spark,
        *(
            make_snapshot_row(16, "new"),
            make_snapshot_row(14, "aired", airs=15),
            make_snapshot_row(14, "withdrawn", airs=16),
        ),
        *(
            make_snapshot_row(14, "next_airing", airs=15),
            make_snapshot_row(16, "next_airing"),
        ),
        *(
            make_snapshot_row(14, "date_changed", airs=16),
            make_snapshot_row(16, "date_changed"),
        ),
        *(
            make_snapshot_row(14, "time_changed"),
            make_snapshot_row(16, "time_changed", clock="7:30AM"),
        ),
        *(
            make_snapshot_row(14, "same time"),
            make_snapshot_row(16, "same time", clock="7:30PM"),
        ),
    )
    changes = to_tuples(
        detect_schedule_changes(snapshots_df, [december(14), december(16)]),
        "home",
        "change_kind",
    )
    assert len(changes) == 6
    assert all(home == kind for home, kind in changes)


def test_gap_or_changed_time_text_ends_span(spark):
    snapshots_df = snapshots(
        spark,
        make_snapshot_row(10),
        make_snapshot_row(11),
        make_snapshot_row(13),
        make_snapshot_row(14, clock="7:30PM"),
    )
    spans = sorted(
        to_tuples(
            listing_spans(snapshots_df, december(14)), "span_no", "valid_to", "is_open"
        )
    )
    assert spans == [
        (1, december(11), False),
        (2, december(13), False),
        (3, december(14), True),
    ]


def test_slots_clash_across_midnight_unless_an_hour_apart_or_sharing_a_team(spark):
    snapshots_df = snapshots(
        spark,
        make_snapshot_row(15, "A", airs=20, clock="11:45PM", away="X"),
        make_snapshot_row(15, "B", airs=21, clock="12:44AM", away="Y"),
        make_snapshot_row(15, "C", airs=21, clock="0:45", away="Y"),
    )
    assert sorted(
        to_tuples(find_slot_clashes(snapshots_df), "home", "clashes", "nearest_minutes")
    ) == [("A", 1, 59), ("B", 1, 59)]


def test_row_arriving_exactly_at_run_time_is_late(spark):
    late_row = (*make_listing(1, day=15)[:-1], datetime(2025, 12, 16, 6))
    candidates_df = candidates(
        make_df(spark, "raw_listings", [late_row, make_listing(2, day=16)]),
        aliases(spark),
    )
    effects_df = compute_late_arrival_effects(
        candidates_df, [december(15), december(16), december(17)]
    )
    assert sorted(to_tuples(effects_df, "run_date", "effect")) == [
        (december(15), "missed"),
        (december(16), "spurious"),
    ]


def test_edit_takes_effect_next_day_and_removed_alias_can_be_restored(spark):
    edits = [
        (2, datetime(2025, 12, 14), "comp", NORTH, "remove", "Cup", "Coast Cup"),
        (1, datetime(2025, 12, 15, 23, 59), "comp", NORTH, "add", "Cup", "Coast Cup"),
    ]
    alias_history = build_alias_history(
        aliases(spark), make_df(spark, "alias_edits", edits)
    )
    listings_df = make_df(
        spark, "raw_listings", [make_listing(day, day=day) for day in (14, 15, 16)]
    )
    assert sorted(to_tuples(resolve(listings_df, alias_history), "seq")) == [
        (14,),
        (16,),
    ]


def test_volume_drop_is_flagged_only_below_half_the_median(spark):
    volumes = {10: 4, 11: 4, 12: 8, 13: 2, 14: 1}
    rows = [
        make_listing(100 * day + n, day=day)
        for day, volume in volumes.items()
        for n in range(volume)
    ]
    drops_df = detect_volume_drops(
        make_df(spark, "raw_listings", rows), december(15)
    ).drop("channel")
    assert sorted(to_tuples(drops_df)) == [
        (december(14), 1, 4.0, 4, "low"),
        (december(15), 0, 4.0, 5, "missing"),
    ]


def test_lint_reports_all_issues_for_an_alias(spark):
    # The mojibake name is synthetic test data.
    issues_df = lint(
        aliases(spark, teams=[("Otters", " Ã©  x"), ("Otters", " Ã©  x")])
    ).filter("copies = 2")
    assert {issue for (issue,) in to_tuples(issues_df, "issue")} == {
        "repeated",
        "ambiguous",
        "outer_space",
        "double_space",
        "mojibake",
    }


def test_alias_chains_resolve_to_terminal_name_or_null_for_cycles(spark):
    edges = ["ab", "bc", "ac", "cc", "xy", "yx"]
    chains_df = resolve_alias_chains(
        make_df(spark, "team_aliases", [(NORTH, *edge) for edge in edges])
    ).drop("grp")
    assert sorted(to_tuples(chains_df)) == [
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "c", 0),
        ("x", None, None),
        ("y", None, None),
    ]


def test_groups_propagate_through_opponents_in_same_sport(spark):
    rows = [
        make_listing(1, teams=" Otters - A"),
        make_listing(2, teams="B vs. A "),
        make_listing(3, sport="Golf", teams="A - Otters"),
    ]
    inferred_df = infer_groups_from_opponents(
        make_df(spark, "raw_listings", rows), aliases(spark).teams
    )
    assert sorted(to_tuples(inferred_df)) == [
        ("Football", "A", NORTH, 1),
        ("Football", "B", NORTH, 2),
        ("Golf", "A", None, None),
        ("Golf", "Otters", None, None),
    ]


def test_lookup_repair_prefers_team_swap_to_date_shift_and_skips_postponed_fixtures(
    spark,
):
    postponed_flags = {
        "20_B_vs_A": "no",
        "21_A_vs_B": "no",
        "20_Off_vs_B": "yes",
        "20_B_vs_Off": "no",
        "19_C_vs_B": "no",
    }
    responses = [
        (
            n,
            f"Cup_2025-12-{key}",
            datetime(2025, 12, 15),
            make_response_body((n, postponed_flags[key])),
        )
        for n, key in enumerate(postponed_flags)
    ]
    snapshots_df = snapshots(
        spark, *(make_snapshot_row(15, home, comp="Cup") for home in ("A", "Off", "C"))
    )
    repairs_df = find_recoverable_lookups(
        snapshots_df, make_df(spark, "lookup_responses", responses)
    )
    assert sorted(to_tuples(repairs_df, "home", "repair", "fixture_id")) == [
        ("A", "swapped", "0"),
        ("C", "day_before", "4"),
    ]


def test_lookup_with_no_results_is_retried_only_on_a_later_day(spark):
    lookups = {
        "outage": (15, "<html>"),
        "stale": (14, '{"event":null}'),
        "fresh": (15, '{"event":null}'),
    }
    live_event_template = '{"event":[{"idEvent":"1","strPostponed":"no"},%s]}'
    lookups |= {
        "emptied": (14, make_response_body()),
        "just empty": (15, make_response_body()),
    }
    lookups |= {
        "live, null": (14, live_event_template % "null"),
        "live, keyless": (14, live_event_template % "{}"),
    }
    responses = [
        (response_id, f"nan_2025-12-20_{home}_vs_B", datetime(2025, 12, day), body)
        for response_id, (home, (day, body)) in enumerate(lookups.items())
    ]
    snapshots_df = snapshots(
        spark, *(make_snapshot_row(15, home) for home in (*lookups, "unasked"))
    )
    retry_queue_df = find_lookups_to_retry(
        snapshots_df, make_df(spark, "lookup_responses", responses), december(15)
    )
    reasons = {
        key.split("_")[2]: reason
        for key, reason in to_tuples(retry_queue_df, "lookup_key", "reason")
    }
    assert reasons == {
        "outage": "bad_answer",
        "stale": "not_found",
        "emptied": "not_found",
        "unasked": "never_asked",
    }


def test_match_by_opponent_handles_key_delimiters_in_names(spark):
    alias_tables = aliases(
        spark,
        comps=[("Odd", "X_2025-12-20"), ("Cup", None)],
        teams=[("Kites", "A_vs_B"), ("Rooks", "Rooks"), ("Blank", None)],
    )
    bodies_by_key = {
        "Coast Cup_2025-12-20_Bay Otters_vs_Zed": make_response_body(
            ("1", "no"), ("9", "yes")
        ),
        "Coast Cup_2025-12-20_Bay Otters_vs_Young_vs_Old": make_response_body(
            ("1", "no")
        ),
        "Coast Cup_2025-12-20_Bay Otters_vs_": make_response_body(("2", "no")),
        "Coast Cup_2025-12-21_Bay Otters_vs_Later": make_response_body(("3", "no")),
        "nan_2025-12-20_Bay Otters_vs_Nameless": make_response_body(("4", "no")),
        "X_2025-12-20_2025-12-20_Q_vs_vs_A_vs_B": make_response_body(("5", "no")),
        "Coast Cup_2025-12-20_Rooks_vs_Twins": make_response_body(
            ("6", "no"), ("7", "no")
        ),
    }
    fetched_at = datetime(2025, 12, 15)
    responses_df = make_df(
        spark,
        "lookup_responses",
        [
            (response_id, key, fetched_at, bodies_by_key[key])
            for response_id, key in enumerate(bodies_by_key)
        ],
    )
    titles = [
        "Otters - Blank",
        "?? - Otters",
        "Rooks - ?",
        "Otters - Herons",
        "? - ?",
        "Otters",
    ]
    rows = [
        *(make_listing(seq, teams=teams) for seq, teams in enumerate(titles)),
        make_listing(9, teams=" - Kites", comp="Odd"),
    ]
    matched_df = match_by_opponent(
        find_partially_matched_listings(
            make_df(spark, "raw_listings", rows), alias_tables
        ),
        alias_tables,
        responses_df,
    )
    assert sorted(
        to_tuples(matched_df, "seq", "side", "name", "fixtures", "fixture_id", "team")
    ) == [
        (0, "away", "Blank", 1, "1", "Young_vs_Old"),
        (1, "home", "??", 0, None, None),
        (2, "away", "?", 2, None, None),
        (9, "home", "", 1, "5", "Q_vs"),
    ]
