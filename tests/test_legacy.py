import pytest

from airledger.errors import MissingSnapshotError
from airledger.functions.dates import date_range
from airledger.plans.legacy import (
    LEGACY_DAYS,
    LEGACY_SUBMISSIONS,
    legacy_resolve,
    publish_legacy,
    compute_legacy_deltas,
    replay_days,
    resolve_legacy,
    store_legacy_snapshots,
)
from airledger.schemas import CANONICAL_SCHEMA
from airledger.sources.inputs import InputTables, scrape_days
from tests.support import (
    aliases,
    to_multiset,
    december,
    connect_duckdb,
    make_df,
    make_listing,
    query_multiset,
    to_tuples,
)


def resolved(spark, *rows):
    rows = [
        (
            december(day),
            day,
            december(air_day),
            "19:30",
            "Rugby Union",
            channel,
            "Cup",
            home,
            "B",
        )
        for day, air_day, channel, home in rows
    ]
    return make_df(spark, f"snapshot_date date, seq bigint, {CANONICAL_SCHEMA}", rows)


def test_legacy_resolution_is_stricter_and_keeps_duplicates(spark):
    alias_tables = aliases(
        spark,
        grp="Rugby Union",
        channels=[("one", "One")],
        comps=[("Shield", None), ("Unwatched", "U")],
    )
    rows = [
        make_listing(1, sport="Rugby League"),
        make_listing(2, sport="Rugby Union", teams="Otters vs. Herons"),
        make_listing(3, sport="Rugby Union Sevens"),
        make_listing(4, sport="Rugby Union", comp="Shield"),
        make_listing(5, sport="Rugby Union", comp="Unwatched"),
        make_listing(6, sport="Rugby Union", heading="TBA"),
    ]
    watchlist_df = make_df(spark, "legacy_watchlist", [("Cup",), ("Cup",), ("Shield",)])
    assert to_tuples(
        resolve_legacy(
            make_df(spark, "raw_listings", rows), alias_tables, watchlist_df
        ),
        "seq",
    ) == [(1,), (1,)]


def test_unchanged_listing_reappears_in_delta_every_third_day(spark):
    delta_df = compute_legacy_deltas(
        resolved(spark, *((day, 30, "TV", "A") for day in range(1, 9))),
        date_range([december(1), december(8)]),
    )
    assert sorted(day.day for (day,) in to_tuples(delta_df, "run_date")) == [1, 4, 7]


def test_delta_drops_colliding_keys_and_only_previous_two_air_dates(spark):
    resolved_df = resolved(
        spark,
        (15, 20, "TV", "1A"),
        (15, 21, "TV1", "A"),
        *((15, air_day, "TV", str(air_day)) for air_day in (12, 13, 14, 15)),
    )
    assert sorted(
        to_tuples(compute_legacy_deltas(resolved_df, [december(15)]), "home")
    ) == [("12",), ("15",)]


def test_replay_overwrites_snapshots_and_resumes_from_stored_deltas(
    spark, store, awkward_dir
):
    inputs = InputTables(spark, awkward_dir)
    resolved_df = resolve_legacy(
        inputs.listings(), inputs.aliases(), inputs["legacy_watchlist"]
    )
    days = scrape_days(inputs.listings())
    store_legacy_snapshots(store, resolved_df, days)
    for known_days in (days[:1], days[:3], days, days):
        delta_df = replay_days(store, resolved_df, known_days)
    assert (
        to_multiset(delta_df)
        == to_multiset(store[LEGACY_DAYS].read())
        == query_multiset(connect_duckdb(awkward_dir), "legacy_delta_replay")
    )

    for _ in range(2):
        score_df = publish_legacy(
            store, delta_df, inputs["lookup_responses"], date_range(days)
        )
    assert to_multiset(score_df) == query_multiset(
        connect_duckdb(awkward_dir), "legacy_publish_score"
    )
    assert store[LEGACY_SUBMISSIONS].read().count() == sum(
        count for (count,) in to_tuples(score_df, "submitted")
    )


def test_overwriting_snapshot_restarts_replay_from_that_day(spark, store):
    days = date_range([december(15), december(17)])
    replay_days(store, resolved(spark, (17, 20, "TV", "A")), days)
    corrected_df = resolved(spark, (16, 20, "TV", "A"), (17, 20, "TV", "A"))
    store_legacy_snapshots(store, corrected_df, [december(16)])
    assert to_tuples(replay_days(store, corrected_df, days), "run_date") == [
        (december(16),)
    ]


def test_replay_raises_when_earlier_snapshot_is_missing(spark, store, tmp_path):
    resolved_df = resolved(spark, (15, 20, "TV", "A"))
    replay_days(store, resolved_df, [december(15)])
    with pytest.raises(MissingSnapshotError, match="2025-12-16"):
        replay_days(store, resolved_df, [december(17)])

    _, delta_path = sorted(
        tmp_path.glob("store/legacy_days/data/*/run_date=2025-12-15")
    )
    delta_path.rename(tmp_path / "misplaced")
    with pytest.raises(MissingSnapshotError, match="2025-12-15"):
        replay_days(store, resolved_df, [december(16)])


def test_legacy_resolve_raises_for_unscraped_day(spark, awkward_dir):
    with pytest.raises(MissingSnapshotError, match="2025-12-17"):
        legacy_resolve(spark, awkward_dir, days=[december(17)])
