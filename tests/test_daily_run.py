from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from airledger.cli import main
from airledger.errors import MissingSnapshotError, SchemaError, UnknownGroupError
from airledger.plain_sql import load_plain_sql
from airledger.plans.daily import get_completed_stages, daily_run
from airledger.plans.delta import DELTAS
from airledger.plans.ingest import RAW_SNAPSHOTS
from airledger.plans.links import LINKS
from airledger.plans.outcomes import OUTCOMES
from airledger.plans.resolve import BAD_DATES, SNAPSHOTS
from airledger.sources.alias_folders import write_alias_folders
from airledger.sources.audit_log import HEADERS, AuditLog
from airledger.sources.inputs import InputTables
from airledger.sources.store import Store
from tests.page_tree import compute_pending_listings
from tests.support import (
    NORTH,
    SimulatedCrash,
    make_arrow_table,
    to_multiset,
    december,
    connect_duckdb,
    query_multiset,
    stop_before,
    write_inputs,
)


def publish_daily_in_sql(input_dir):
    """Publish pending dates one at a time in plain SQL and return the publish counts and final links."""
    connection = connect_duckdb(input_dir)
    listings = sorted(compute_pending_listings(input_dir), key=lambda row: row[:2])
    counts = Counter()
    pending_dates = connection.sql(
        "SELECT snapshot_date FROM guide_pages EXCEPT SELECT snapshot_date FROM raw_listings"
    ).fetchall()
    for (day,) in sorted(pending_dates):
        rows = [
            (seq, *row[2:], None)
            for seq, row in enumerate(listings, start=2**62)
            if row[2] == day
        ]
        connection.executemany(
            "INSERT INTO raw_listings VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", rows
        )
        counts += query_multiset(connection, "publish_counts")
        added_links_sql = f"SELECT fixture_id, channel FROM ({load_plain_sql('publish_links')}) WHERE status = 'added'"
        connection.sql(f"INSERT INTO broadcast_links {added_links_sql}")
    return counts, Counter(
        connection.sql(
            "SELECT DISTINCT * FROM broadcast_links WHERE channel IS NOT NULL"
        ).fetchall()
    )


def read_store_contents(store):
    tables = [
        store[spec]
        for spec in (RAW_SNAPSHOTS, BAD_DATES, SNAPSHOTS, DELTAS, OUTCOMES, LINKS)
    ]
    return [
        to_multiset(table.read())
        for table in (*tables, *(AuditLog(store, status) for status in HEADERS))
    ]


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("unbroken"))
    return to_multiset(daily_run(spark, awkward_dir, store.root)), store


def test_multi_day_run_matches_day_by_day_sql_reference(unbroken, awkward_dir):
    counts, store = unbroken
    assert (
        counts,
        to_multiset(store[LINKS].read(), "fixture_id", "channel"),
    ) == publish_daily_in_sql(awkward_dir)


def test_sample_data_counts_match_sql_reference(spark, small_dir):
    assert (
        to_multiset(daily_run(spark, small_dir)) == publish_daily_in_sql(small_dir)[0]
    )


def test_recovery_from_crash_at_each_stage_matches_uninterrupted_run(
    spark, store, awkward_dir, unbroken, monkeypatch
):
    crash_points = {
        "ingested": "/raw_snapshots/index",
        "resolved": "/snapshots/index",
        "compared": "/deltas/index",
        "published": "/outcomes/index",
        "logged": "/audit/error/2025-12-22",
    }
    for stage, path_part in crash_points.items():
        with stop_before(monkeypatch, path_part), pytest.raises(SimulatedCrash):
            daily_run(spark, awkward_dir, store.root)
        assert (
            get_completed_stages(store)[stage]
            < get_completed_stages(unbroken[1])[stage]
        )

    assert to_multiset(daily_run(spark, awkward_dir, store.root)) == unbroken[0]
    assert get_completed_stages(store) == get_completed_stages(unbroken[1])
    assert read_store_contents(store) == read_store_contents(unbroken[1])
    for spec in (RAW_SNAPSHOTS, SNAPSHOTS, DELTAS, OUTCOMES):
        assert {
            partition.version for partition in store[spec].partitions().values()
        } == {1}


def test_incremental_daily_runs_match_multi_day_run(
    spark, store, awkward_dir, unbroken
):
    counts = Counter()
    for day in sorted({row[0] for row in unbroken[0]}):
        counts += to_multiset(
            daily_run(spark, awkward_dir, store.root, run_dates=[day])
        )
    assert counts == unbroken[0]
    assert read_store_contents(store) == read_store_contents(unbroken[1])


def test_invalid_input_fails_before_writing_output(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    with pytest.raises(MissingSnapshotError, match="2025-12-01"):
        daily_run(spark, input_dir, str(tmp_path / "out"), run_dates=[december(1)])
    with pytest.raises(UnknownGroupError, match="Rugby Onion"):
        daily_run(spark, input_dir, str(tmp_path / "out"), groups=["Rugby Onion"])
    pq.write_table(
        make_arrow_table("fixture_id bigint", []),
        tmp_path / "in/broadcast_links.parquet/0.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="fixture_id should be string but is bigint.*channel should be string but is missing",
    ):
        daily_run(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_runs_selected_dates_and_groups(
    spark, store, awkward_dir, tmp_path, capsys, caplog
):
    write_alias_folders(
        InputTables(spark, awkward_dir).aliases(),
        str(tmp_path / "aliases"),
        ("guide", "database"),
    )
    options = [
        "--alias-folders",
        str(tmp_path / "aliases"),
        "--alias-header",
        "guide",
        "database",
    ]
    main(
        [
            "run",
            awkward_dir,
            store.root,
            "--date",
            "2025-12-20",
            "--date",
            "2025-12-21",
            "--group",
            NORTH,
            *options,
        ]
    )
    assert get_completed_stages(store)["logged"] == set(
        product([december(20), december(21)], [NORTH])
    )
    assert f"2025-12-21 {NORTH}: " in caplog.text

    main(["status", store.root])
    assert "ingested: 2025-12-21\n" in capsys.readouterr().out
    main(["export", store.root, str(tmp_path / "desk")])
    assert len(list(tmp_path.glob(f"desk/{NORTH}/logs/*.csv"))) == 4
    main(["run", awkward_dir, store.root, "--date", "2025-12-22", "--group", NORTH])
    main(["export", store.root, str(tmp_path / "desk")])
    assert len(list(tmp_path.glob(f"desk/{NORTH}/logs/*.csv"))) == 5


def test_cli_lists_queries_and_saves_results(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "\nlint_aliases: " in capsys.readouterr().out
    main(["query", "lint_aliases", awkward_dir, "--save", str(tmp_path / "lint")])
    assert to_multiset(pq.read_table(tmp_path / "lint")) == query_multiset(
        connect_duckdb(awkward_dir), "lint_aliases"
    )
