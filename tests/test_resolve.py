from datetime import date

import pytest

from airledger.errors import BadDateError, MissingSnapshotError
from airledger.operators.aliases import translate
from airledger.plans.resolve import (
    BAD_DATES,
    REJECTS,
    SNAPSHOTS,
    get_dated_listings,
    export_snapshots,
    resolve,
    resolve_free_form_dates,
    store_rejects,
    store_snapshots,
)
from tests.support import (
    NORTH,
    make_alias_tables,
    aliases,
    to_multiset,
    december,
    make_df,
    make_listing,
    to_tuples,
    write_inputs,
)


def make_raw_listings_df(spark, *rows):
    return make_df(spark, "raw_listings", rows)


def test_distinct_aliases_fan_out_but_duplicates_do_not(spark):
    alias_tables = aliases(
        spark,
        channels=[("one", "One"), ("one", None)],
        comps=[("Cup", None)],
        teams=[("Otters", "Otters Women"), ("Herons", "Herons II"), ("Herons", None)],
    )
    rows = to_tuples(
        resolve(make_raw_listings_df(spark, make_listing(1)), alias_tables),
        "channel",
        "comp",
    )
    assert len(rows) == 8
    assert set(rows) == {("One", "Coast Cup"), ("One", None)}


def test_names_require_exact_match(spark):
    near_misses = [
        "otters - Herons",
        " Otters - Herons",
        "Ötters - Herons",
        "Otters v Herons",
        None,
    ]
    rows = [make_listing(seq, teams=teams) for seq, teams in enumerate(near_misses)]
    assert resolve(
        make_raw_listings_df(
            spark, *rows, make_listing(8, sport=None), make_listing(9, comp="cup")
        ),
        aliases(spark),
    ).isEmpty()


def test_snapshot_deduplicates_by_earliest_date_then_scrape_order(spark):
    listings_df = make_raw_listings_df(
        spark,
        make_listing(1, heading="21 December", clock="1:00PM"),
        make_listing(2, clock="9:00PM"),
        make_listing(3, clock="6:00PM", sport="Am. Football"),
        make_listing(
            4, day=16, heading="21 December", clock="00:30", teams="Otters vs. Herons"
        ),
    )
    resolved_rows = sorted(
        to_tuples(
            resolve(listings_df, aliases(spark), year=2024),
            "seq",
            "air_date",
            "time_text",
        )
    )
    assert resolved_rows == [
        (2, date(2024, 12, 20), "9:00PM"),
        (4, date(2024, 12, 21), "00:30"),
    ]


def test_translate_with_full_join_keeps_unmatched_names_and_unused_aliases(spark):
    channels_df = make_df(spark, "channel string", [("one",), ("unknown",)])
    joined_df = translate(
        channels_df,
        aliases(spark, channels=[("idle", "Idle")]).channels,
        "channel",
        into="name",
        how="full",
    )
    assert set(to_tuples(joined_df)) == {
        ("one", "One"),
        ("unknown", None),
        (None, "Idle"),
    }


def test_day_without_raw_listings_fails(spark, store):
    with pytest.raises(MissingSnapshotError, match="2025-12-16"):
        store_snapshots(
            store,
            make_raw_listings_df(spark, make_listing(1)),
            aliases(spark),
            days=[december(15), december(16)],
        )


def test_bad_dates_are_quarantined_or_raise_in_strict_mode(spark, store):
    non_failing_rows = [
        make_listing(1),
        make_listing(2, heading="TBA", comp="Untracked"),
        make_listing(3, heading=None),
    ]
    with pytest.raises(BadDateError, match="Listing 4"):
        store_snapshots(
            store,
            make_raw_listings_df(
                spark, *non_failing_rows, make_listing(4, heading="TBA")
            ),
            aliases(spark),
            strict=True,
        )
    assert not store[SNAPSHOTS].partitions()

    store_snapshots(
        store,
        make_raw_listings_df(spark, *non_failing_rows, make_listing(4, heading="TBA")),
        aliases(spark),
    )
    assert to_tuples(store[BAD_DATES].read(), "seq", "date_text") == [(4, "TBA")]

    store_snapshots(
        store,
        make_raw_listings_df(spark, *non_failing_rows),
        aliases(spark),
        strict=True,
    )
    assert store[BAD_DATES].read().isEmpty()


def test_rerun_overwrites_only_requested_days_and_groups(spark, store):
    listings_df = make_raw_listings_df(spark, make_listing(1), make_listing(2, day=16))
    store_snapshots(store, listings_df, aliases(spark))
    store_snapshots(store, listings_df, aliases(spark, grp="Football South"))
    store_snapshots(
        store,
        make_raw_listings_df(spark, make_listing(3, comp="Untracked")),
        aliases(spark),
        [december(15)],
        [NORTH],
    )
    assert set(to_tuples(store[SNAPSHOTS].read(), "grp", "seq")) == {
        (NORTH, 2),
        ("Football South", 1),
        ("Football South", 2),
    }
    assert len(store[SNAPSHOTS].partitions()) == 4


def test_exported_snapshots_are_sorted_and_include_header_when_empty(
    spark, store, tmp_path
):
    listings_df = make_raw_listings_df(
        spark,
        make_listing(1),
        make_listing(2, teams="Herons - Otters"),
        make_listing(3, day=16, sport="Golf"),
    )
    store_snapshots(store, listings_df, aliases(spark, comps=[("Cup", None)]))
    export_snapshots(store, str(tmp_path))
    header = "date,time,sport,channel,comp,ht,at"
    assert (
        tmp_path / NORTH / "logs/scraped_2025_12_15_df.csv"
    ).read_text().splitlines() == [
        header,
        "2025-12-20,7:30PM,Football,One,Coast Cup,Bay Otters,Lake Herons",
        "2025-12-20,7:30PM,Football,One,Coast Cup,Lake Herons,Bay Otters",
        "2025-12-20,7:30PM,Football,One,,Bay Otters,Lake Herons",
        "2025-12-20,7:30PM,Football,One,,Lake Herons,Bay Otters",
    ]
    assert (
        tmp_path / NORTH / "logs/scraped_2025_12_16_df.csv"
    ).read_text().splitlines() == [header]


def test_rerun_overwrites_rejects_for_requested_day(spark, store):
    listings_df = make_raw_listings_df(
        spark, make_listing(1, channel="two"), make_listing(2, day=16, channel="two")
    )
    store_rejects(store, listings_df, aliases(spark))
    store_rejects(
        store,
        listings_df,
        aliases(spark, channels=[("two", "Two")]),
        days=[december(16)],
    )
    assert to_multiset(store[REJECTS].read(), "seq", "reason") == {
        (1, "unknown_channel"): 1
    }


def test_parses_free_form_date_headings_and_times(spark):
    month_day_by_heading = {
        **dict.fromkeys(
            [
                "Mon 15th of December",
                "DEC. 15",
                " 15\u2003 dec\n",
                "15.12.",
                "12/15",
                "15 - 12",
            ],
            (12, 15),
        ),
        **{
            "09.12.": (12, 9),
            "09/12": (9, 12),
            "December 1st": (12, 1),
            "Tue , 2nd Dec.": (12, 2),
        },
    }
    time_texts = ["7 pm", "7:30 P.M.", "19h30", "19:30:15", " 12AM "]
    invalid_rows = [
        make_listing(0, heading=text)
        for text in (None, "", "Today", "Monday", "29 February", "13/13", "31.04.")
    ]
    invalid_rows += [
        make_listing(0, clock=text)
        for text in (None, "", "noon", "24:00", "13 pm", "7:60 pm", "19:30:60")
    ]
    valid_rows = [
        *(make_listing(0, heading=text) for text in month_day_by_heading),
        *(make_listing(0, clock=text) for text in time_texts),
    ]
    parsed_df = get_dated_listings(
        make_raw_listings_df(spark, *valid_rows, *invalid_rows), free_form=True
    )
    expected = [
        (row[2], row[3], date(2025, *month_day_by_heading.get(row[2], (12, 20))))
        for row in valid_rows
    ]
    assert sorted(to_tuples(parsed_df, "date_text", "time_text", "air_date")) == sorted(
        expected
    )


def test_free_form_listings_are_deduplicated_and_unparseable_rows_quarantined(
    spark, store, tmp_path
):
    rows = [
        make_listing(1),
        make_listing(2, heading="19.12."),
        make_listing(3, teams="Herons - Otters"),
    ]
    rows += [
        make_listing(4, teams="Herons - Otters", clock="7 pm"),
        make_listing(5, heading="TBA"),
        make_listing(6, 16, clock=None),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        raw_listings=[*rows, make_listing(7, heading="TBA", comp="?")],
        **make_alias_tables()
    )
    resolved_rows = to_tuples(
        resolve_free_form_dates(spark, input_dir, store.root),
        "seq",
        "air_date",
        "free_form",
    )
    assert sorted(resolved_rows) == [(2, december(19), True), (3, december(20), False)]
    assert sorted(to_tuples(store[BAD_DATES].read(), "seq")) == [(5,), (6,)]
    assert set(store[SNAPSHOTS].partitions()) == {
        (december(15), NORTH),
        (december(16), NORTH),
    }
