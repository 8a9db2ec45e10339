"""Scalability tests for the jobs' shuffles, write volume and memory usage. All rows and pages are synthetic."""

import random
import re
import tracemalloc
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from airledger.catalog import all_queries
from airledger.functions import markup
from airledger.models import team_matcher, withdrawals
from airledger.operators import dedup, set_cover
from airledger.plans.resolve import diagnose_listings, resolve, resolve_dates
from airledger.reports.schedule import find_slot_clashes
from airledger.schemas import BROADCAST_KEY, SNAPSHOT_SCHEMA
from airledger.sources import csv_files
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize
from airledger.sources.snapshot_csv import write_raw_csv
from airledger.streaming import listings as listing_streams
from tests.brute_force import compute_greedy_cover
from tests.support import (
    NORTH,
    make_alias_tables,
    to_multiset,
    december,
    make_df,
    make_listing,
    settings,
    make_snapshot_row,
    to_tuples,
    write_inputs,
)

QUERIES = all_queries()
NO_BROADCAST_JOIN_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_full_plan(df):
    with settings(df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}):
        return get_short_plan(df)


def get_short_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(*plans):
    """Return the set of partitioning column names for each hash exchange in the plans."""
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]


@pytest.fixture
def folder(tmp_path):
    """Write inputs for two matches listed on four days, one with an unknown team, plus an edit adding its alias."""
    matches = [
        (day, teams)
        for day in range(15, 19)
        for teams in ("Otters - Herons", "Otters - Kites")
    ]
    listings = [
        make_listing(seq, day, teams=teams) for seq, (day, teams) in enumerate(matches)
    ]
    edits = [(1, listings[0][-1], "team", NORTH, "add", "Kites", "Hill Kites")]
    return write_inputs(
        tmp_path / "in", raw_listings=listings, alias_edits=edits, **make_alias_tables()
    )


@pytest.fixture
def run(spark, folder, monkeypatch):
    """Provide a query runner that returns the row count and the physical plans of the result and all Parquet writes."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def spy_write_parquet(writer, *args):
        plans.append(get_short_plan(writer._df))
        write_parquet(writer, *args)

    def run_query(name):
        return materialize(QUERIES[name](spark, folder)).count(), "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    return run_query


def capture_written_tables(module, monkeypatch):
    tables = []
    monkeypatch.setattr(
        module, "materialize", lambda df: tables.append(materialize(df)) or tables[-1]
    )
    return tables


def has_per_day_shuffle(plans):
    return any(
        {"snapshot_date", "home", "away"} <= keys for keys in get_shuffle_keys(plans)
    )


def test_greedy_cover_prunes_covered_items_from_large_input(spark, monkeypatch):
    tables = capture_written_tables(set_cover, monkeypatch)
    items_by_owner = {
        0: range(1600),
        1: range(1000, 2000),
        2: range(1900, 2100),
        3: range(2050, 2110),
    }
    rows = [
        (0, owner, item) for owner, items in items_by_owner.items() for item in items
    ]
    cover_df = set_cover.greedy_cover(
        make_df(spark, "problem int, owner int, item int", rows + rows[:9])
    )
    assert to_multiset(cover_df) == Counter(compute_greedy_cover(rows))
    assert [table.count() for table in tables if "item" in table.columns] == [2860, 660]


def test_grouping_resolved_dates_by_broadcast_key_adds_no_shuffle(spark, folder):
    write_inputs(
        folder,
        raw_listings=[
            make_listing(20, 15, "19 December"),
            make_listing(21, 16, "21 December"),
        ],
    )
    args = (
        InputTables(spark, folder)["raw_listings"],
        InputTables(spark, folder).aliases(),
    )
    dates_df = resolve_dates(*args)
    assert get_shuffle_keys(
        get_full_plan(dates_df.groupBy(*BROADCAST_KEY).count())
    ) == get_shuffle_keys(get_full_plan(dates_df))
    assert to_multiset(dates_df) == to_multiset(resolve(*args), *dates_df.columns)


def test_large_page_is_parsed_without_buffering_items():
    page = (
        "<ul><li class=dateSeparator><span>1 May</span>"
        + "<li><b>19:30</b><ul><li><b>Coast Cup</b></ul>" * 3000
    )
    tracemalloc.start()
    try:
        match_count = sum(
            item == ("1 May", ["19:30", "Coast Cup"])
            for item in markup.read_items(page, repair=True)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_count == 3000 and peak_bytes < 3 * len(page)


def test_alias_edit_impact_does_not_shuffle_by_date(run):
    row_count, plans = run("alias_edit_impact")
    assert row_count == 1 and not any(
        keys & {"snapshot_date", "air_date"} for keys in get_shuffle_keys(plans)
    )


def test_staged_csv_parts_are_compressed_when_merged_by_copy(
    spark, tmp_path, monkeypatch
):
    def spy_join_parts(spark, staging, folders):
        part_sizes.extend(
            part.stat().st_size for part in Path(staging).glob("parts/*/part-*")
        )
        return join_parts(spark, staging, folders)

    part_sizes, join_parts = [], csv_files._join_parts
    monkeypatch.setattr(csv_files, "_join_parts", spy_join_parts)
    write_raw_csv(
        make_df(spark, "raw_listings", [make_listing(seq) for seq in range(2000)]),
        str(tmp_path),
    )
    text = (tmp_path / "scraped_2025_12_15.csv").read_text()
    assert text.count("\n") == 2001 and 0 < sum(part_sizes) < len(text) / 4


def test_parsed_page_batch_is_yielded_in_small_chunks():
    lengths = [0, 9000, *[100] * 300, None]
    pages = pa.array([None if length is None else "x" * length for length in lengths])
    chunks = list(
        markup.read_in_runs(lambda page: range(len(page)), pages, pa.list_(pa.int32()))
    )
    assert pa.concat_arrays(chunks).to_pylist() == [
        list(range(length or 0)) for length in lengths
    ]
    assert max(len(chunk.flatten()) for chunk in chunks[1:]) < 4200


def test_slot_clashes_are_found_across_time_buckets_with_one_shuffle(spark):
    rng = random.Random(5)
    slots = {
        (rng.choice("ABC"), rng.choice("XYZ"), rng.randrange(2880)) for _ in range(120)
    }
    slots |= {
        ("D", "W", 359),
        ("E", "V", 418),
        ("F", "U", 419),
        ("D", "W", 1440),
        ("E", "V", 1381),
    }
    rows = [
        make_snapshot_row(
            15, h, 20 + start // 1440, f"{start // 60 % 24:02}:{start % 60:02}", away=a
        )
        for h, a, start in slots
    ]
    clashes_df = find_slot_clashes(make_df(spark, SNAPSHOT_SCHEMA, rows + rows[:20]))
    assert len(get_shuffle_keys(get_full_plan(clashes_df))) == 1
    assert to_multiset(
        clashes_df, "home", "away", "clashes", "nearest_minutes"
    ) == Counter(
        (home, away, len(gaps), min(gaps))
        for home, away, start in slots
        if (
            gaps := [
                abs(start - other)
                for h, a, other in slots
                if h != home and a != away and abs(start - other) < 60
            ]
        )
    )


def test_stream_alias_refresh_writes_without_rebalance(run):
    row_count, plans = run("stream_alias_refresh")
    assert row_count == 2 and "REBALANCE" not in plans
    # The one date that the edit doesn't invalidate is merged separately.
    assert (
        sum({"snapshot_date", "home"} <= keys for keys in get_shuffle_keys(plans)) == 1
    )


def test_stream_lookup_matches_writes_without_rebalance(run):
    row_count, plans = run("stream_lookup_matches")
    assert row_count == 4 and "REBALANCE" not in plans


def test_resolve_free_form_dates_avoids_per_day_shuffle(run):
    row_count, plans = run("resolve_free_form_dates")
    assert row_count == 4 and not has_per_day_shuffle(plans)


@pytest.mark.parametrize("wanted", [[], [3], [0, 2, 3, 9], range(40), [None, 1, 2]])
def test_keep_first_per_day_matches_deduplicating_by_key_and_day(spark, wanted):
    def offset_to_date(offset):
        return None if offset is None else december(1) + timedelta(offset)

    rng = random.Random(7)
    days = [offset_to_date(offset) for offset in wanted]
    choices = ["a", None], [None, *map(offset_to_date, range(45))], [None, 1, 2]
    samples = [tuple(map(rng.choice, choices)) for _ in range(400)]
    rows = [(*sample, row_id) for row_id, sample in enumerate(samples)]
    schema = "name string, day date, turn int, id int"
    deduplicated_df = dedup.keep_first_per_day(
        make_df(spark, schema, rows), ["name"], ["turn"], "day", days
    )
    filtered_df = make_df(spark, schema, [row for row in rows if row[1] in days])
    assert to_multiset(deduplicated_df) == to_multiset(
        dedup.keep_first(filtered_df, ["name", "day"], ["turn"])
    )


def test_snapshot_export_avoids_per_day_shuffle(run, monkeypatch):
    export_plans, write_csv = [], DataFrameWriter.csv

    def spy_write_csv(writer, *args, **kwargs):
        export_plans.append(get_short_plan(writer._df))
        write_csv(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "csv", spy_write_csv)
    assert run("resolved_snapshot_round_trip")[0] == 4 and not has_per_day_shuffle(
        *export_plans
    )


def test_terms_sharing_a_signature_yield_distinct_pairs(spark):
    def get_signatures(term):
        return {term[:i] + term[i + 1 :] for i in range(len(term) + 1)}

    rng = random.Random(3)
    word_lists = [
        ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(80)]
        for _ in range(2)
    ]
    tables = (
        make_df(spark, "grp string, word string", [(NORTH, word) for word in words])
        for words in word_lists
    )
    query_df, candidate_df = (
        team_matcher._extract_terms(table, "word", "array(word)") for table in tables
    )
    words_by_id = dict(to_tuples(query_df.union(candidate_df), "term_id", "word"))
    pairs = sorted(
        (words_by_id[a], words_by_id[b])
        for a, b in to_tuples(team_matcher._find_similar_terms(query_df, candidate_df))
    )
    assert pairs == sorted(
        {
            (a, b)
            for a in word_lists[0]
            for b in word_lists[1]
            if get_signatures(a) & get_signatures(b)
        }
    )


def test_infer_team_groups_has_no_broadcast_exchange(run):
    row_count, plans = run("infer_team_groups")
    assert row_count == 1 and "BroadcastExchange" not in plans


def test_classify_missing_sport_repartitions_before_aggregating(run):
    row_count, plans = run("classify_missing_sport")
    assert row_count == 2 and re.search(
        r"hashpartitioning\(comp#\d+, teams#\d+, channel#\d+, \d+\), REPARTITION", plans
    )


def test_rerun_day_uses_single_per_day_shuffle(run):
    row_count, plans = run("rerun_day_after_edits")
    assert (
        row_count == 5
        and sum({"snapshot_date", "home"} <= keys for keys in get_shuffle_keys(plans))
        == 1
    )


def test_predict_withdrawals_retains_team_names_only_for_scoring_date(
    spark, folder, monkeypatch
):
    tables = capture_written_tables(withdrawals, monkeypatch)
    assert to_tuples(withdrawals.predict_withdrawals(spark, folder), "home") == [
        ("Bay Otters",)
    ]
    assert [
        to_tuples(table.filter("home IS NOT NULL"), "snapshot_date") for table in tables
    ] == [[(december(17),)]] * 2


def test_diagnose_listings_prunes_date_text_before_team_joins(spark, folder):
    inputs = InputTables(spark, folder)
    with settings(spark, NO_BROADCAST_JOIN_CONF):
        plan = get_full_plan(
            diagnose_listings(inputs["raw_listings"], inputs.aliases()).select("reason")
        )
    assert (
        "date_text"
        not in plan[
            : re.search(r"Exchange hashpartitioning\(.*home_name", plan).start()
        ]
    )


def test_stream_daily_delta_writes_without_rebalance_or_per_day_shuffle(run):
    row_count, plans = run("stream_daily_delta")
    assert (
        row_count == 1 and "REBALANCE" not in plans and not has_per_day_shuffle(plans)
    )


def test_team_matcher_does_not_reshuffle_name_pairs_for_grouping_or_labelling(
    spark, run
):
    with settings(spark, NO_BROADCAST_JOIN_CONF):
        row_count, plans = run("learn_team_matcher")
    assert row_count == 1 and not any(
        {"name", "target_name"} <= keys for keys in get_shuffle_keys(plans)
    )


def test_names_are_aggregated_before_lookup_join(spark, folder):
    with settings(spark, NO_BROADCAST_JOIN_CONF):
        unmatched_df = team_matcher.find_all_unmatched_names(InputTables(spark, folder))
        plan = get_full_plan(unmatched_df)
    assert "Aggregate" not in plan[: plan.index("LeftOuter")]
    assert to_tuples(unmatched_df) == [
        (NORTH, "Kites", 4, 1, december(15), december(18), False)
    ]


def test_resolve_prunes_date_text_and_filters_unsplittable_teams_before_shuffle(
    spark, folder
):
    inputs = InputTables(spark, folder)
    with settings(spark, NO_BROADCAST_JOIN_CONF):
        plan = get_full_plan(
            resolve(
                inputs["raw_listings"],
                inputs.aliases(),
                days=[december(15), december(16)],
            )
        )
    first_shuffle_pos = re.search(r"Exchange hashpartitioning\(comp#", plan).start()
    assert (
        "date_text" not in plan[:first_shuffle_pos]
        and "Contains(teams" in plan[first_shuffle_pos:]
    )


def test_rerun_writes_snapshots_with_zstd_compression(spark, folder, tmp_path):
    files = QUERIES["rerun_day_after_edits"](
        spark, folder, str(tmp_path / "store")
    ).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_multi_day_micro_batch_reads_only_other_dates_from_store(
    spark, folder, tmp_path, monkeypatch
):
    def spy_deltas(snapshots, run_dates):
        days_read.append(
            set(
                re.findall(
                    r"snapshot_date=2025-12-(\d+)", " ".join(snapshots.inputFiles())
                )
            )
        )
        return original_deltas(snapshots, run_dates)

    days_read = []
    original_deltas = listing_streams.deltas
    store_dir = str(tmp_path / "store")
    monkeypatch.setattr(listing_streams, "deltas", spy_deltas)
    QUERIES["stream_daily_delta"](spark, folder, store_dir)
    write_inputs(
        folder,
        raw_listings=[
            make_listing(100 + day, day, "19 December") for day in (10, 13, 16)
        ],
    )
    streamed_df = QUERIES["stream_daily_delta"](spark, folder, store_dir)
    assert days_read == [set(), {"15", "17", "18"}]
    assert to_multiset(streamed_df) == to_multiset(
        QUERIES["backfill_deltas"](spark, folder), *streamed_df.columns
    )
