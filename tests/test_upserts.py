"""Test that upserts to stored tables are order-independent, idempotent and safe to interrupt."""

import pytest

from airledger.plans.alias_edits import (
    INVALID_EDITS,
    merge_edits,
    rerun_days,
    init_alias_tables,
    read_aliases,
    get_valid_edits,
)
from airledger.plans.resolve import SNAPSHOTS, resolve, store_snapshots
from airledger.plans.schedule import merge_into_schedule, read_schedule
from airledger.sources.inputs import InputTables, scrape_days
from airledger.sources.scratch import materialize
from tests.support import (
    NORTH,
    SimulatedCrash,
    aliases,
    to_multiset,
    december,
    connect_duckdb,
    make_df,
    make_listing,
    read_table,
    query_multiset,
    stop_before,
    to_tuples,
)


def test_merge_edits_handles_late_replayed_and_interrupted_batches(
    spark, store, awkward_dir, monkeypatch
):
    inputs = InputTables(spark, awkward_dir)
    edits = sorted(read_table(awkward_dir, "alias_edits"), key=lambda edit: edit[1])
    older_df, newer_df = (
        make_df(spark, "alias_edits", rows) for rows in (edits[:70], edits[70:])
    )
    init_alias_tables(store, inputs.aliases())
    with stop_before(monkeypatch, "/aliases/index"), pytest.raises(SimulatedCrash):
        merge_edits(store, newer_df)
    for batch_df in (newer_df, older_df, older_df):
        init_alias_tables(store, inputs.aliases())
        merge_edits(store, batch_df)

    assert to_multiset(read_aliases(store)) == query_multiset(
        connect_duckdb(awkward_dir), "apply_alias_edits"
    )
    invalid_ids = {edit[:1] for edit in edits} - set(
        to_tuples(get_valid_edits(inputs["alias_edits"]), "edit_id")
    )
    assert (
        sorted(to_tuples(store[INVALID_EDITS].read(), "edit_id"))
        == sorted(invalid_ids)
        != []
    )


def test_rerun_empties_partition_of_group_with_no_remaining_competitions(
    spark, store, monkeypatch
):
    listings_df = make_df(
        spark, "raw_listings", [make_listing(1), make_listing(2, day=16)]
    )
    store_snapshots(store, listings_df, aliases(spark))
    with stop_before(monkeypatch, "/snapshots/index"), pytest.raises(SimulatedCrash):
        rerun_days(store, listings_df, aliases(spark, grp="Golf"), [december(16)])
    assert store[SNAPSHOTS].read().count() == 2

    rerun_days(store, listings_df, aliases(spark, grp="Golf"), [december(16)])
    assert to_tuples(store[SNAPSHOTS].read(), "seq") == [(1,)]
    versions = {
        partition: metadata.version
        for partition, metadata in store[SNAPSHOTS].partitions().items()
    }
    assert versions == {
        (december(15), NORTH): 1,
        (december(16), NORTH): 2,
        (december(16), "Golf"): 2,
    }


def test_schedule_upsert_is_independent_of_day_order(spark, store, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    snapshots_df = materialize(resolve(inputs.listings(), inputs.aliases()))
    days = scrape_days(inputs["raw_listings"])
    for batch_days in (days[2:4], days[4:], days[:3], days[-1:]):
        merge_into_schedule(store, snapshots_df, batch_days)
    assert to_multiset(read_schedule(store)) == query_multiset(
        connect_duckdb(awkward_dir), "upsert_broadcast_schedule"
    )


@pytest.mark.parametrize("order", [(15, 16), (16, 15)])
def test_empty_snapshot_marks_listed_broadcasts_as_dropped(spark, store, order):
    snapshots_df = resolve(
        make_df(spark, "raw_listings", [make_listing(1, heading="30 December")]),
        aliases(spark),
    )
    for day in order:
        merge_into_schedule(store, snapshots_df, [december(day)])
    assert to_tuples(read_schedule(store), "days_seen", "state") == [(1, "dropped")]
