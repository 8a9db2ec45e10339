"""Tests for reconciling the outbox against a later export of the fixture database's links."""

from collections import Counter

import pytest

from airledger.cli import main
from airledger.plans.deliveries import (
    DELIVERIES,
    summarize_backlog,
    import_links,
    reconcile,
)
from airledger.plans.links import (
    INITIAL,
    LINKS,
    NO_RUN,
    REPLAY,
    insert_links,
    init_link_table,
    with_null_run,
)
from airledger.plans.publish import publish_links
from airledger.plans.submission import (
    ACKNOWLEDGED,
    BATCHES,
    acknowledge,
    hand_over,
    pending_batches,
)
from tests.support import (
    SimulatedCrash,
    make_alias_tables,
    make_response_body,
    to_multiset,
    make_df,
    make_listing,
    stop_before,
    to_tuples,
    write_inputs,
)


def make_channel_one_links(fixture_ids):
    return [(fixture_id, "One") for fixture_id in fixture_ids]


def test_reconcile_acknowledges_complete_batches_and_reports_missing_links(
    spark, store, tmp_path, monkeypatch
):
    init_link_table(
        store, make_df(spark, "broadcast_links", make_channel_one_links("o"))
    )
    insert_links(
        store,
        REPLAY,
        with_null_run(
            make_df(spark, "broadcast_links", make_channel_one_links("abcdefg"))
        ),
        [NO_RUN],
        1,
    )
    hand_over(store, batch_size=2)
    acknowledge(store, NO_RUN, [0], REPLAY)

    exported_links = [*make_channel_one_links("oacddezz"), ("b", None), ("f", "one")]
    with stop_before(
        monkeypatch, "acknowledged_batches/index/000000002"
    ), pytest.raises(SimulatedCrash):
        reconcile(store, make_df(spark, "broadcast_links", exported_links))
    input_dir = write_inputs(tmp_path / "in", broadcast_links=exported_links)
    main(
        [
            "reconcile",
            input_dir,
            store.root,
            "--state",
            "missing",
            "--save",
            f"{tmp_path}/missing",
        ]
    )

    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/missing"), "batch_no", "item_no", "fixture_id"
    ) == [(0, 1, "b")]
    assert to_tuples(summarize_backlog(store[DELIVERIES].read())) == [
        (REPLAY, None, None, 4, 2, 2, 4, 2, 1)
    ]
    assert to_multiset(store[ACKNOWLEDGED].read(), "batch_no") == Counter([(0,), (1,)])
    hand_over(store)
    assert to_tuples(pending_batches(store), "batch_no") == [(2,), (3,)]
    imported_df = store[LINKS].read().filter(f"job = '{INITIAL}'")
    assert to_multiset(imported_df, "fixture_id", "channel") == Counter(
        [*make_channel_one_links("oz"), ("f", "one")]
    )


def test_externally_created_link_is_marked_present_and_not_batched(
    spark, store, tmp_path
):
    lookup_key = "Coast Cup_2025-12-20_Bay Otters_vs_Lake Herons"
    response = (
        1,
        lookup_key,
        make_listing(1)[-1],
        make_response_body(("theirs", "no"), ("ours", "no")),
    )
    input_dir = write_inputs(
        tmp_path / "in",
        raw_listings=[make_listing(1)],
        lookup_responses=[response],
        **make_alias_tables(),
    )
    assert reconcile(store, make_df(spark, "broadcast_links", [])).isEmpty()

    import_links(
        store, make_df(spark, "broadcast_links", make_channel_one_links(["theirs"]))
    )
    outcomes_df = publish_links(spark, input_dir, store.root)
    assert dict(to_tuples(outcomes_df, "fixture_id", "status")) == {
        "theirs": "present",
        "ours": "added",
    }
    hand_over(store)
    assert to_tuples(store[BATCHES].read(), "fixture_id") == [("ours",)]
