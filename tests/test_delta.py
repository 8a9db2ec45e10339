from collections import Counter
from itertools import product

import pytest

from airledger.cli import main
from airledger.errors import MissingSnapshotError
from airledger.plans.delta import DELTAS, deltas, rebuild_deltas, run_delta
from airledger.plans.resolve import store_snapshots
from airledger.schemas import SNAPSHOT_SCHEMA
from tests.support import (
    NORTH,
    aliases,
    to_multiset,
    december,
    make_df,
    make_listing,
    make_snapshot_row,
    to_tuples,
)


@pytest.mark.parametrize("window_days", [2, 3])
def test_deltas_match_brute_force_for_all_presence_patterns(spark, window_days):
    days = range(10, 16)
    rows, expected = [], Counter()
    for pattern, air_day in product(
        product([False, True], repeat=len(days)), (9, 13, 20)
    ):
        listed_days, home = [
            day for day, is_listed in zip(days, pattern) if is_listed
        ], str(pattern)
        rows += [make_snapshot_row(day, home, air_day) for day in listed_days]
        for run_day in days:
            days_in_window = [
                day for day in listed_days if run_day - window_days < day <= run_day
            ]
            if len(days_in_window) == 1 and air_day >= run_day:
                expected[
                    december(run_day),
                    december(days_in_window[0]),
                    home,
                    december(air_day),
                ] += 1
    delta_df = deltas(
        make_df(spark, SNAPSHOT_SCHEMA, rows),
        [december(day) for day in days],
        window_days,
    )
    assert (
        to_multiset(delta_df, "run_date", "snapshot_date", "home", "air_date")
        == expected
    )


def test_deltas_ignore_time_changes_detect_date_changes_and_isolate_groups(spark):
    rows = [
        *(
            make_snapshot_row(14, "retimed"),
            make_snapshot_row(15, "retimed", clock="20:00"),
        ),
        *(make_snapshot_row(14, "moved"), make_snapshot_row(15, "moved", airs=21)),
        *(
            make_snapshot_row(15, "shared"),
            make_snapshot_row(15, "shared", grp="Football South"),
        ),
    ]
    assert to_multiset(
        deltas(make_df(spark, SNAPSHOT_SCHEMA, rows), [december(15)]), "home"
    ) == {("moved",): 2, ("shared",): 2}


def test_run_delta_reuses_stored_snapshots_and_logs_missing_dates(spark, store, caplog):
    listings_df = make_df(
        spark, "raw_listings", [make_listing(1, day=14), make_listing(2, day=15)]
    )
    store_snapshots(store, listings_df, aliases(spark), days=[december(14)])
    delta_df = run_delta(
        store,
        listings_df,
        aliases(spark, channels=[("one", "One HD")]),
        [(december(15), NORTH)],
    )
    assert to_tuples(delta_df, "row_no", "seq", "channel") == [(0, 2, "One HD")]
    assert f"No snapshot of 2025-12-13 for {NORTH}" in caplog.text


def test_run_delta_raises_when_run_date_snapshot_is_missing(spark, store):
    with pytest.raises(MissingSnapshotError, match="2025-12-16"):
        run_delta(
            store,
            make_df(spark, "raw_listings", [make_listing(1)]),
            aliases(spark),
            [(december(16), NORTH)],
        )


def test_rebuild_overwrites_only_requested_dates(spark, store):
    listings_df = make_df(
        spark, "raw_listings", [make_listing(1, day=10), make_listing(2, day=15)]
    )
    rebuild_deltas(store, listings_df, aliases(spark))
    rebuild_deltas(
        store, listings_df, aliases(spark, grp="Football South"), [december(15)]
    )
    assert set(to_tuples(store[DELTAS].read(), "run_date", "grp")) == {
        (december(10), NORTH),
        (december(15), "Football South"),
    }


def test_cli_delta_imports_csv_snapshot_history_into_store(spark, store, tmp_path):
    raw_header = "date,time,sport,teams,comp,channel"
    resolved_header = "date,time,sport,channel,comp,ht,at"
    raw_lines = [
        raw_header,
        "20 Dec,19:30,Golf,A - B,Open,two",
        "20 Dec,19:30,Golf,A - B,Open,one",
    ]
    files = {
        "_config/channels.csv": ["source_name,target_name", "one,One", "two,Two"],
        "Golf/comps.csv": ["source_name,target_name", "Open,The Open"],
        "Golf/teams.csv": ["source_name,target_name", "A,Aces", "B,Birdies"],
        "_logs/scraped_2025_12_15.csv": raw_lines,
        "_logs/scraped_2025_12_16.csv": raw_lines,
        "Golf/logs/scraped_2025_12_13_df.csv": [
            resolved_header,
            *(
                f"2025-12-20,7:30PM,Golf,{channel},The Open,Aces,Birdies"
                for channel in ("Zed", "One", "Old")
            ),
        ],
    }
    for name, lines in files.items():
        (tmp_path / "desk" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "desk" / name).write_text("\n".join(lines))

    def compute_delta_channels(day):
        main(
            [
                "delta",
                str(tmp_path / "desk"),
                store.root,
                day,
                "--save",
                str(tmp_path / day),
            ]
        )
        return [
            channel
            for (channel,) in to_tuples(
                spark.read.parquet(str(tmp_path / day)).orderBy("row_no"), "channel"
            )
        ]

    assert compute_delta_channels("2025-12-15") == ["Two", "Zed", "Old"]
    assert compute_delta_channels("2025-12-16") == []
