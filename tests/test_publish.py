from datetime import date, datetime, time
from itertools import product

import pytest

from airledger.cli import main
from airledger.plans.backfill import (
    links_with_submissions,
    merge_submissions,
    store_submissions,
)
from airledger.plans.daily import daily_run
from airledger.plans.delta import DELTAS, backfill_deltas
from airledger.plans.links import LINKS, UNUSABLE_LINKS, init_link_table
from airledger.plans.publish import (
    OUTCOMES,
    compute_outcomes,
    publish_counts,
    publish_links,
    publish_runs,
    log_run_counts,
    compute_run_counts,
)
from airledger.sources.audit_log import AuditLog
from airledger.sources.inputs import InputTables, get_group_names, scrape_days
from tests.support import (
    NORTH,
    SimulatedCrash,
    make_alias_tables,
    make_response_body,
    to_multiset,
    december,
    connect_duckdb,
    make_df,
    make_listing,
    query_multiset,
    stop_before,
    to_tuples,
    write_inputs,
)


def delta(spark, *home_teams, day=15):
    rows = [
        (
            december(day),
            NORTH,
            row_no,
            december(day),
            row_no,
            december(20),
            "19:30",
            "Football",
            "One",
            "Cup",
            home,
            "B",
        )
        for row_no, home in enumerate(home_teams)
    ]
    return make_df(spark, DELTAS.schema, rows)


def responses(spark, bodies_by_home):
    rows = [
        (response_id, f"Cup_2025-12-20_{home}_vs_B", datetime(2025, 12, 15), body)
        for response_id, (home, body) in enumerate(bodies_by_home.items())
    ]
    return make_df(spark, "lookup_responses", rows)


def test_compute_outcomes_assigns_each_status(spark):
    bodies_by_home = {
        "new": make_response_body(("1", "no"), ("2", None)),
        "again": make_response_body(("1", "Yes")),
        "linked": make_response_body(("3", "no")),
        "off": make_response_body(("4", "yes")),
        "nothing": make_response_body(),
        "broken": "<html>",
    }
    links_df = make_df(
        spark,
        "broadcast_links",
        [("3", "One"), ("3", "One"), ("1", "one"), ("2", None)],
    )
    outcomes_df = compute_outcomes(
        delta(spark, *bodies_by_home, "unasked"),
        responses(spark, bodies_by_home),
        links_df,
    )
    assert sorted(
        to_tuples(outcomes_df, "home", "fixture_id", "status", "error_code")
    ) == [
        ("again", "1", "present", None),
        ("broken", None, "error", "J"),
        ("linked", "3", "present", None),
        ("new", "1", "added", None),
        ("new", "2", "added", None),
        ("off", "4", "postponed", None),
        ("unasked", None, "error", "T"),
    ]


@pytest.mark.parametrize(
    "stage", ["outcomes/index", "links/index", "audit/added", "audit/error"]
)
def test_retry_after_crash_writes_no_duplicates(
    spark, store, monkeypatch, tmp_path, stage
):
    quoted_name = 'The "A", Old'
    responses_df = responses(spark, {quoted_name: make_response_body(("1", "no"))})
    runs = [(december(15), NORTH), (december(16), NORTH)]
    delta_df = delta(spark, quoted_name, "lost").union(
        delta(spark, quoted_name, day=16)
    )
    with stop_before(monkeypatch, stage), pytest.raises(SimulatedCrash):
        publish_runs(store, delta_df, responses_df, runs[:1], time(7, 5))
    for _ in range(2):
        publish_runs(store, delta_df, responses_df, runs, time(7, 5))

    assert to_tuples(store[LINKS].read(), "fixture_id", "channel", "added_on") == [
        ("1", "One", december(15))
    ]
    assert to_tuples(AuditLog(store, "added").read()) == [
        ("2025-12-15 07:05:00", f"*** {quoted_name} vs B on One added.")
    ]
    assert to_tuples(AuditLog(store, "error").read(), "message") == [
        ("*** lost vs B on One cannot be found. Error Code: T ***",)
    ]
    headers = {
        path.read_text().splitlines()[0]
        for path in tmp_path.glob("store/audit/*/*.csv")
    }
    assert headers == {"Timestamp,AddedMessage", "Timestamp,ErrorMessage"}


def write_fixture_inputs(input_dir, day=december(15)):
    """Write inputs for two fixtures with a lookup response and one without. The Ants have no alias yet."""
    titles = ["Otters - Herons", "Ants - Herons", "Herons - Otters"]
    listing_rows = [
        (seq, day, *make_listing(seq, teams=teams)[2:])
        for seq, teams in enumerate(titles)
    ]
    response_rows = [
        (
            response_id,
            f"Coast Cup_{day.year}-12-20_{home}_vs_Lake Herons",
            datetime(2025, 12, 15),
            make_response_body((home, "no")),
        )
        for response_id, home in enumerate(["Bay Otters", "Ash Ants"])
    ]
    write_inputs(input_dir, **make_alias_tables(grp="Football South"))
    return write_inputs(
        input_dir,
        raw_listings=listing_rows,
        lookup_responses=response_rows,
        **make_alias_tables(),
    )


def read_links_and_logs(store):
    logs = [
        sorted(to_tuples(AuditLog(store, status).read(), "message"))
        for status in ("added", "error")
    ]
    return [sorted(to_tuples(store[LINKS].read(), "fixture_id")), *logs]


@pytest.mark.parametrize(
    "stage", [None, "outcomes/index", "links/index", "audit/added"]
)
def test_republish_after_alias_fix_adds_only_new_link(
    spark, store, tmp_path, monkeypatch, stage
):
    def run_publish():
        return sorted(
            to_tuples(
                publish_links(spark, input_dir, store.root, groups=[NORTH]),
                "row_no",
                "home",
                "status",
            )
        )

    input_dir = write_fixture_inputs(tmp_path / "in")
    assert run_publish() == [(0, "Bay Otters", "added"), (1, "Lake Herons", "error")]
    write_inputs(input_dir, team_aliases=[(NORTH, "Ants", "Ash Ants")])
    if stage:
        with stop_before(monkeypatch, stage), pytest.raises(SimulatedCrash):
            run_publish()
    for _ in range(1 if stage else 2):
        assert run_publish() == [
            (0, "Ash Ants", "added"),
            (1, "Bay Otters", "added"),
            (2, "Lake Herons", "error"),
        ]
        assert read_links_and_logs(store) == [
            [("Ash Ants",), ("Bay Otters",)],
            [
                ("*** Ash Ants vs Lake Herons on One added.",),
                ("*** Bay Otters vs Lake Herons on One added.",),
            ],
            [
                (
                    "*** Lake Herons vs Bay Otters on One cannot be found. Error Code: T ***",
                )
            ],
        ]
        assert [
            partition.version for partition in store[OUTCOMES].partitions().values()
        ] == [2]


def test_daily_run_reprocesses_completed_day_only_with_redo(spark, store, tmp_path):
    def run_and_get_counts(**options):
        counts_df = daily_run(
            spark,
            input_dir,
            store.root,
            run_dates=[december(15)],
            groups=[NORTH],
            **options,
        )
        return to_tuples(counts_df, "delta_rows", "added", "errors")

    input_dir = write_fixture_inputs(tmp_path / "in")
    assert run_and_get_counts() == [(2, 1, 1)]
    write_inputs(input_dir, team_aliases=[(NORTH, "Ants", "Ash Ants")])
    assert run_and_get_counts() == [(2, 1, 1)]
    assert run_and_get_counts(redo=True) == [(3, 2, 1)]
    assert list(map(len, read_links_and_logs(store))) == [2, 2, 1]


def test_cli_publishes_non_default_year_for_single_group(spark, tmp_path):
    day = date(2026, 12, 15)
    input_dir = write_fixture_inputs(tmp_path / "in", day)
    output_path = str(tmp_path / "counts")
    assert to_multiset(publish_counts(spark, input_dir), "no_events") == {(True,): 2}
    main(
        [
            "query",
            "publish_counts",
            input_dir,
            "--year",
            "2026",
            "--group",
            NORTH,
            "--date",
            str(day),
            "--save",
            output_path,
        ]
    )
    assert to_tuples(spark.read.parquet(output_path), "run_date", "grp", "added") == [
        (day, NORTH, 1)
    ]
    with pytest.raises(SystemExit, match="doesn't take --year"):
        main(["query", "lint_aliases", input_dir, "--year", "2026"])


def test_group_with_empty_delta_reports_no_events(spark, caplog):
    delta_df = delta(spark, "A")
    outcomes_df = compute_outcomes(
        delta_df,
        responses(spark, {"A": make_response_body(("1", "no"))}),
        make_df(spark, "broadcast_links", []),
    )
    with caplog.at_level("INFO", "airledger"):
        log_run_counts(
            compute_run_counts(
                delta_df, outcomes_df, [(december(15), NORTH), (december(15), "Golf")]
            )
        )
    assert caplog.messages == [
        f"2025-12-15 {NORTH}: 1 links added, 0 already present",
        "2025-12-15 Golf: no events",
    ]


def test_backfill_resumed_after_crash_matches_plain_sql(
    spark, store, awkward_dir, monkeypatch
):
    inputs = InputTables(spark, awkward_dir)
    days = scrape_days(inputs["raw_listings"])
    groups = get_group_names(inputs.aliases())
    deltas_df = backfill_deltas(spark, awkward_dir)

    def run_backfill(run_dates):
        init_link_table(store, inputs["broadcast_links"])
        store_submissions(
            store, deltas_df, inputs["lookup_responses"], product(run_dates, groups)
        )
        merge_submissions(store)

    run_backfill(days[:2])
    with stop_before(monkeypatch, "/links/index"), pytest.raises(SimulatedCrash):
        run_backfill(days[:4])
    run_backfill(days)
    run_backfill(days)
    assert to_multiset(links_with_submissions(store)) == query_multiset(
        connect_duckdb(awkward_dir), "backfill_links"
    )
    assert (
        store[UNUSABLE_LINKS].read().count()
        == inputs["broadcast_links"].filter("channel IS NULL").count()
    )
