"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

from collections import Counter
from datetime import date, datetime

import pytest

from airledger.catalog import all_queries
from tests.support import (
    NORTH,
    make_alias_tables,
    make_response_body,
    to_multiset,
    december,
    make_listing,
    write_inputs,
)

QUERIES = all_queries()
SOUTH, RUGBY = "Football South", "Rugby Union"
OTTERS = "Bay Otters"
HERONS = "Lake Herons"
CUP = "Coast Cup"
HEADER = "date,time,sport,channel,comp,ht,at"


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        assert to_multiset(
            QUERIES[query_name](spark, write_inputs(tmp_path, **tables))
        ) == Counter(expected)

    return assert_query_result


def teams(*names):
    return [(name, name) for name in names]


def key(home, airs=20, comp=CUP, away=HERONS):
    return f"{comp}_2025-12-{airs}_{home}_vs_{away}"


def responses(*pairs):
    """Build response rows from (lookup key, body) pairs, with increasing fetch timestamps."""
    return [
        (n, lookup_key, datetime(2025, 12, 15, 1, n), body)
        for n, (lookup_key, body) in enumerate(pairs)
    ]


def make_archive_file(day, *lines, desk="north", grp=NORTH):
    return f"{desk}/{grp}/logs/scraped_{day:%Y_%m_%d}_df.csv", "\n".join(
        [HEADER, *lines]
    )


def line(home, airs=20, channel="One", comp=CUP):
    return f"2025-12-{airs},19:30,Football,{channel},{comp},{home},{HERONS}"


def test_channel_page_manifest(check):
    early = datetime(2025, 12, 15, 1)
    late = datetime(2025, 12, 15, 2)
    url = "https://guide.example/channels/"
    check(
        "channel_page_manifest",
        [
            (december(15), "one", url + "one", 3, 2, False),
            (december(15), "a b", url + "a b", 0, None, False),
            (december(16), "one", url + "one", 0, None, True),
            (december(16), "a b", url + "a b", 0, None, True),
        ],
        guide_pages=[
            *(
                (page_id, december(15), "one", fetched_at, None)
                for page_id, fetched_at in [(1, late), (2, late), (3, early)]
            ),
            (4, december(16), "unlisted", late, ""),
        ],
        raw_listings=[make_listing(1, channel="another")],
        channel_aliases=[
            ("one", "One"),
            ("one", "One HD"),
            ("a b", None),
            (None, "Nameless"),
        ],
    )


def test_build_lookup_requests(check):
    url = "https://fixtures.example/search?e="
    home = "Ä&B.*"
    encoded_suffix = "_2025-12-20_%C3%84%26B.*_vs_Lake+Herons"
    check(
        "build_lookup_requests",
        [
            (december(15), key(home), f"{url}Coast+Cup{encoded_suffix}", 2, 2, True),
            (
                december(15),
                key(home, comp="nan"),
                f"{url}nan{encoded_suffix}",
                2,
                2,
                False,
            ),
        ],
        raw_listings=[
            make_listing(day, day, teams=f"{home} - Herons") for day in (15, 16)
        ],
        lookup_responses=responses((key(home), None)),
        **make_alias_tables(
            channels=[("one", "One HD")], comps=[("Cup", None)], teams=teams(home)
        ),
    )


def test_delta_with_stored_history(check):
    def make_delta_row(run_day, snapshot_day, home, airs=20, time_text="19:30"):
        return (
            december(run_day),
            NORTH,
            december(snapshot_day),
            december(airs),
            time_text,
            "Football",
            "One",
            CUP,
            home,
            HERONS,
        )

    check(
        "delta_with_stored_history",
        [
            *(
                make_delta_row(14, 14, "Old Otters"),
                make_delta_row(14, 14, "Kites"),
                make_delta_row(14, 14, "Aired", airs=14),
            ),
            *(
                make_delta_row(15, 14, "Old Otters"),
                make_delta_row(15, 15, OTTERS, time_text="7:30PM"),
            ),
        ],
        snapshot_files=[
            make_archive_file(
                december(14),
                line("Old Otters"),
                line("Kites"),
                line("Twice"),
                line("Aired", airs=14),
            ),
            make_archive_file(december(14), line("Twice"), desk="south"),
            make_archive_file(december(15), line("Superseded")),
        ],
        raw_listings=[make_listing(1), make_listing(2, teams="Kites - Herons")],
        **make_alias_tables(teams=teams("Kites")),
    )


def test_alias_edit_impact(check):
    edits = [
        ("remove", "Kites", "Kites"),
        ("add", "Kites", "Red Kites"),
        ("add", "Oters", OTTERS),
    ]
    edits.append(("unknown operation", "Herons", HERONS))
    listings = [(15, "Kites"), (15, "Otters"), (16, "Oters"), (16, "Rooks")]
    check(
        "alias_edit_impact",
        [
            (NORTH, december(20), "One", CUP, home, HERONS, *change)
            for home, *change in [
                ("Kites", 1, 0, "lost"),
                ("Red Kites", 0, 1, "gained"),
                (OTTERS, 1, 2, "changed"),
            ]
        ],
        raw_listings=[
            make_listing(seq, day, teams=f"{home} - Herons")
            for seq, (day, home) in enumerate(listings)
        ],
        alias_edits=[
            (n, datetime(2025, 12, 16), "team", NORTH, *edit)
            for n, edit in enumerate(edits)
        ],
        **make_alias_tables(teams=teams("Kites", "Rooks")),
    )


def test_legacy_current_diff(check):
    # The legacy rules don't split on "vs.". They also drop both copies of a same-day duplicate and keep old broadcasts.
    listings = [
        *(
            (15, "Otters - Herons", 20),
            (15, "Kites vs. Herons", 20),
            (15, "Rooks - Herons", 10),
        ),
        *(
            (15, "Wrens - Herons", 20),
            (15, "Wrens - Herons", 20),
            (16, "Wrens - Herons", 20),
        ),
    ]
    check(
        "legacy_current_diff",
        [
            (
                december(20),
                "One",
                CUP,
                OTTERS,
                HERONS,
                2,
                2,
                december(15),
                december(15),
                "same_day",
            ),
            (
                december(20),
                "One",
                CUP,
                "Kites",
                HERONS,
                0,
                2,
                None,
                december(15),
                "current_only",
            ),
            (
                december(10),
                "One",
                CUP,
                "Rooks",
                HERONS,
                2,
                0,
                december(15),
                None,
                "legacy_only",
            ),
            (
                december(20),
                "One",
                CUP,
                "Wrens",
                HERONS,
                1,
                1,
                december(16),
                december(15),
                "current_earlier",
            ),
        ],
        raw_listings=[
            make_listing(seq, day, f"{air_day} December", sport=RUGBY, teams=title)
            for seq, (day, title, air_day) in enumerate(listings)
        ],
        legacy_watchlist=[("Cup",)],
        **make_alias_tables(grp=RUGBY, teams=teams("Kites", "Rooks", "Wrens")),
    )


def test_reconcile_aliases(check):
    check(
        "reconcile_aliases",
        [
            ("channel", None, "one", 3, 3, 1, "matched"),
            ("channel", None, "two", 1, 0, 0, "unmatched"),
            ("comp", NORTH, "Cup", 3, 1, 1, "matched"),
            ("team", NORTH, "Otters", 3, 1, 1, "matched"),
            ("team", NORTH, "otters", 1, 0, 0, "unmatched"),
            ("team", NORTH, "Herons", 0, 1, 1, "unused"),
        ],
        raw_listings=[
            *(
                make_listing(1, teams="Otters - Otters"),
                make_listing(2, teams="otters - Otters"),
                make_listing(3, teams="Herons"),
            ),
            make_listing(4, comp="Untracked", channel="two"),
        ],
        **make_alias_tables(channels=[("one", "One"), ("one", None), (None, "Two")]),
    )


def test_alias_drift_report(check):
    check(
        "alias_drift_report",
        [
            ("channel", None, "one", 3, 2, december(1), december(3)),
            ("team", SOUTH, HERONS, 2, 1, december(3), december(3)),
        ],
        snapshot_files=[
            make_archive_file(
                december(1),
                *[line(OTTERS, channel="one")] * 2,
                line("Damaged", airs=32),
            ),
            make_archive_file(
                december(3), line(HERONS, channel="one", comp=""), grp=SOUTH
            ),
        ],
        **make_alias_tables(),
    )


def test_alias_target_hit_rates(check):
    ambiguous_aliases = [
        ("Otters", "Sea Otters"),
        ("Kites", "Red"),
        ("Kites", "Black"),
        ("Rooks", "Idle"),
        ("Rooks", OTTERS),
    ]
    check(
        "alias_target_hit_rates",
        [
            *(
                (NORTH, "Otters", OTTERS, 1, 1, "confirmed"),
                (NORTH, "Otters", "Sea Otters", 1, 0, "dead"),
            ),
            *(
                (NORTH, "Kites", "Red", 1, 0, "unknown"),
                (NORTH, "Kites", "Black", 1, 0, "unknown"),
            ),
            *(
                (NORTH, "Rooks", OTTERS, 1, 1, "confirmed"),
                (NORTH, "Rooks", "Idle", 0, 0, "unknown"),
            ),
        ],
        raw_listings=[
            make_listing(1),
            make_listing(2, day=16),
            make_listing(3, teams="Kites - Herons"),
        ],
        lookup_responses=responses(
            (key(OTTERS), make_response_body(("1", "yes"))),
            (key("Sea Otters"), make_response_body(("2", "no"))),
            (key("Sea Otters"), make_response_body()),
        ),
        **make_alias_tables(
            teams=[*ambiguous_aliases, ("Herons", None), ("Herons", HERONS)]
        ),
    )


def test_hidden_series_games(check):
    check(
        "hidden_series_games",
        [
            (
                NORTH,
                december(15),
                december(21),
                "One",
                CUP,
                OTTERS,
                HERONS,
                0,
                december(20),
                2,
            )
        ],
        raw_listings=[
            make_listing(seq, heading=f"{air_day} December")
            for seq, air_day in enumerate([21, 20, 21, 22, 23])
        ],
        lookup_responses=responses(
            (key(OTTERS, 20), make_response_body(("1", "no"))),
            (
                key(OTTERS, 21),
                make_response_body(("2", "no"), ("2", "no"), ("3", "no")),
            ),
            (key(OTTERS, 22), make_response_body(("4", "yes"))),
        ),
        **make_alias_tables(),
    )


def make_linked_fixture_tables(listings, postponed=()):
    """Build input tables where each (home, snapshot day, air day) listing resolves to a fixture whose ID is `home`."""
    fixtures = sorted({(home, air_day) for home, _, air_day in listings})
    return {
        "raw_listings": [
            make_listing(seq, day, f"{air_day} December", teams=f"{home} - Herons")
            for seq, (home, day, air_day) in enumerate(listings)
        ],
        "lookup_responses": responses(
            *(
                (
                    key(home, air_day),
                    make_response_body((home, "yes" if home in postponed else "no")),
                )
                for home, air_day in fixtures
            )
        ),
        **make_alias_tables(teams=teams(*(home for home, _ in fixtures))),
    }


def test_stale_links(check):
    listings = [
        ("off", 15, 20),
        ("gone", 14, 16),
        ("gone", 15, 16),
        ("fine", 16, 20),
        ("aired", 15, 15),
    ]
    check(
        "stale_links",
        [
            ("off", "One", december(20), december(15), "postponed"),
            ("gone", "One", december(16), december(15), "withdrawn"),
        ],
        broadcast_links=[
            *((home, "One") for home, *_ in listings),
            ("gone", "one"),
            ("unknown", "One"),
        ],
        **make_linked_fixture_tables(
            [*listings, ("unlinked", 15, 20)], postponed=["off"]
        ),
    )


def test_missing_links(check):
    unchanged_listings = [
        (home, day, 20) for home in ("missed", "linked", "off") for day in (15, 16)
    ]
    other_listings = [
        ("new", 16, 20),
        ("aired", 15, 15),
        ("aired", 16, 15),
        ("gone", 14, 20),
        ("gone", 15, 20),
    ]
    check(
        "missing_links",
        [
            (
                "missed",
                "One",
                december(20),
                NORTH,
                key("missed"),
                "https://fixtures.example/edit?e=missed",
            )
        ],
        broadcast_links=[("linked", "One"), ("missed", "one"), ("missed", None)],
        **make_linked_fixture_tables(
            [*unchanged_listings, *other_listings], postponed=["off"]
        ),
    )


def test_coverage_rollup(check):
    check(
        "coverage_rollup",
        [
            ("comp", NORTH, CUP, 2, 1, 2, 2, 1, 0.5),
            ("comp", NORTH, None, 1, 1, 1, 0, 0, None),
            ("group", NORTH, None, 3, 2, 2, 2, 1, 0.5),
            ("all", None, None, 3, 2, 2, 2, 1, 0.5),
        ],
        raw_listings=[
            make_listing(1),
            make_listing(2, day=16),
            make_listing(3, channel="two"),
            make_listing(4, comp="Friendly"),
        ],
        lookup_responses=responses(
            (key(OTTERS), make_response_body(("1", "yes"), ("2", "no")))
        ),
        broadcast_links=[("1", "One"), ("1", "One"), ("2", "One"), ("2", "two")],
        **make_alias_tables(channels=[("two", "Two")], comps=[("Friendly", None)]),
    )


def test_recurring_audit_errors(check):
    def make_error_entry(timestamp, description, error_code):
        return (
            "added",
            timestamp,
            f"*** {description} cannot be found. Error Code: {error_code} ***",
        )

    check(
        "recurring_audit_errors",
        [("Stow on Sea", 2, 1, 2, 2, datetime(2025, 12, 2, 6), "K")],
        audit_entries=[
            *[
                make_error_entry(
                    "2025-12-01 06:00:00", "Stow on Sea vs Kites on One", "T"
                )
            ]
            * 2,
            make_error_entry(
                "2025-12-02 06:00:00", "Stow on Sea vs Stow on Sea on Two", "K"
            ),
            make_error_entry("2025-12-01 07:00:00", "Kites vs Rooks on One", "T"),
            make_error_entry("2025-12-32 06:00:00", "Kites vs Rooks on One", "T"),
            make_error_entry("2025-12-03 06:00:00", "Kites vs Rooks on One", "t"),
            (
                "error",
                "2025-12-04 06:00:00",
                "*** Stow on Sea vs Kites on Three added.",
            ),
        ],
    )


def test_resolution_funnel(check):
    check(
        "resolution_funnel",
        [
            (NORTH, december(15), 4, 2, 8, 4, 4, 2, False),
            (NORTH, december(16), 0, 0, 0, 0, 0, 0, True),
        ],
        raw_listings=[
            *(
                make_listing(1),
                make_listing(2, heading="21 December"),
                make_listing(3, heading="soon"),
                make_listing(4, teams="Studio"),
            ),
            make_listing(5, day=16, heading="soon", comp="Untracked"),
        ],
        **make_alias_tables(
            comps=[("Cup", None), ("Cup", CUP)], teams=[("Otters", "Sea Otters")]
        ),
    )


def test_untracked_competitions(check):
    known_teams = [
        (grp, name, name)
        for grp in (SOUTH, NORTH, "Basketball")
        for name in ("Otters", "Herons")
    ]
    check(
        "untracked_competitions",
        [("Football", "Plate", 3, 2, NORTH, 2), ("Golf", "Cup", 1, 1, None, 0)],
        raw_listings=[
            *(
                make_listing(1),
                make_listing(2, sport="Golf"),
                make_listing(3, comp="Plate"),
                make_listing(4, comp="Plate", channel="two"),
            ),
            *(
                make_listing(5, comp="Plate", teams="Kites - Herons"),
                make_listing(6, comp="Plate", teams="Studio"),
            ),
        ],
        comp_aliases=[(NORTH, "Cup", CUP)],
        team_aliases=[*known_teams, (SOUTH, "Kites", None)],
    )


def test_where_to_watch(check):
    north_aliases, south_aliases = (
        make_alias_tables(grp, channels=[("two", "Two"), ("two", "beta")])
        for grp in (NORTH, SOUTH)
    )
    start_times = datetime(2025, 12, 15, 10), datetime(2025, 12, 15, 13)
    check(
        "where_to_watch",
        [
            (
                december(15),
                CUP,
                OTTERS,
                HERONS,
                ("One", "Two", "beta"),
                3,
                (NORTH, SOUTH),
                *start_times,
            )
        ],
        raw_listings=[
            make_listing(1, heading="15 December", clock="1:00PM"),
            make_listing(2, heading="15 December", clock="10:00", channel="two"),
            make_listing(3, heading="14 December", teams="Herons - Otters"),
            make_listing(4, day=14),
        ],
        **{name: north_aliases[name] + south_aliases[name] for name in north_aliases},
    )


def test_top_fixtures_by_reach(check):
    expected_ranking = [
        (CUP, "Z", 2),
        (CUP, "A", 1),
        (CUP, "B", 1),
        (CUP, "a", 1),
        (None, "A", 1),
    ]
    broadcasts = [*(("Cup", home, "one") for home in "aBAZ"), ("Cup", "Z", "two")]
    broadcasts += [("Fun", "A", "three"), ("Fun", "B", "four")]
    check(
        "top_fixtures_by_reach",
        [
            (NORTH, december(20), rank, comp, home, HERONS, n, n / 4)
            for rank, (comp, home, n) in enumerate(expected_ranking, 1)
        ],
        raw_listings=[
            make_listing(
                10 * day + seq,
                day,
                teams=f"{home} - Herons",
                comp=comp,
                channel=channel,
            )
            for day in (15, 16)
            for seq, (comp, home, channel) in enumerate(broadcasts)
        ],
        **make_alias_tables(
            channels=teams("two", "three", "four"),
            comps=[("Fun", None)],
            teams=teams(*"aABZ"),
        ),
    )


def test_snapshot_window_status(check):
    jan_1, jan_2 = date(2026, 1, 1), date(2026, 1, 2)
    check(
        "snapshot_window_status",
        [
            (
                "north",
                NORTH,
                december(31),
                1,
                0,
                2,
                ("2025_12_30", "2025_12_29"),
                False,
            ),
            ("north", NORTH, jan_1, 2, 1, 2, ("2025_12_30",), False),
            ("north", NORTH, jan_2, 3, 2, 2, (), True),
            (
                "south",
                NORTH,
                december(31),
                0,
                0,
                0,
                ("2025_12_31", "2025_12_30", "2025_12_29"),
                False,
            ),
            ("south", NORTH, jan_1, 1, 0, 1, ("2025_12_31", "2025_12_30"), False),
            ("south", NORTH, jan_2, 1, 0, 1, ("2026_01_02", "2025_12_31"), False),
        ],
        snapshot_files=[
            *(
                make_archive_file(december(31), line("A"), line("A")),
                make_archive_file(jan_1, "cut"),
                make_archive_file(jan_2),
            ),
            make_archive_file(jan_1, line("A"), desk="south"),
        ],
    )
