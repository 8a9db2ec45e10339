"""Physical plan and scalability tests for jobs that run on large, skewed tables."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from airledger.operators import set_cover, similar_sets
from airledger.operators.bloom import apply_bloom_filter
from airledger.operators.joins import join_on, tiled_join
from airledger.operators.lookups import (
    parse_latest_responses,
    look_up,
    look_up_outcomes,
    parse_responses,
)
from airledger.operators.ranking import number_sorted_runs, top_n_per_group
from airledger.operators.similar_sets import find_similar_groups, find_similar_pairs
from airledger.plans.delta import deltas
from airledger.plans.ingest import ingest_days, page_listings
from airledger.plans.links import (
    DAILY,
    LINKS,
    NO_RUN,
    select_new_links,
    insert_links,
    init_link_table,
    with_null_run,
)
from airledger.plans.resolve import resolve
from airledger.reports.duplicates import SIMULCAST_SIMILARITY
from airledger.reports.schedule import find_slot_clashes
from airledger.schemas import LINK
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize, scratch_scope
from airledger.sources.store import Table, TableSpec
from tests.support import (
    aliases,
    make_response_body,
    to_multiset,
    december,
    settings,
    to_tuples,
)

# Simulate large tables: disable auto-broadcast joins and lower the AQE partition size thresholds to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def inputs(spark, small_dir):
    return InputTables(spark, small_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def get_final_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_delta_pushes_down_date_filter_and_parses_rows_once_in_jvm(inputs, plan_of):
    plan = plan_of(
        deltas(resolve(inputs["raw_listings"], inputs.aliases()), [december(22)])
    )
    (scan,) = (line for line in plan.splitlines() if "raw_listings" in line)
    assert "In(snapshot_date, [2025-12-20,2025-12-21,2025-12-22])" in scan
    assert "landed_at" not in scan
    assert plan.count("RLIKE(date_text") == 1
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_pages_and_responses_are_parsed_once_and_html_is_not_shuffled(
    spark, inputs, plan_of
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(page_listings(inputs["guide_pages"], inputs["channel_aliases"]))
    assert plan.count("ArrowEvalPython") == 1
    assert (
        "Exchange"
        not in plan[plan.index("ArrowEvalPython") : plan.index("guide_pages")]
    )
    assert (
        plan_of(
            parse_responses(inputs["lookup_responses"]).filter("status = 'live'")
        ).count("parseJson")
        == 1
    )


def test_ingest_pushes_down_filter_for_missing_days(
    store, inputs, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(Table, "replace", lambda _, df, days: plans.append(plan_of(df)))
    ingest_days(
        store, inputs.spread("guide_pages"), inputs["channel_aliases"], [december(24)]
    )
    (scan,) = (line for line in plans[0].splitlines() if "guide_pages" in line)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(snapshot_date,2025-12-24\)", scan)


def test_alias_joins_split_skewed_partitions_when_broadcast_is_disabled(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS seq",
        "DATE'2025-12-15' AS snapshot_date",
        *("'20 December' AS date_text", "'19:30' AS time_text", "'Football' AS sport"),
        "IF(id % 7 = 0, string(id), 'Otters - Herons') AS teams",
        "IF(id % 11 = 0, string(id), 'Cup') AS comp",
        "IF(id % 13 = 0, string(id), 'one') AS channel",
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(resolve(skewed_df, aliases(spark)))
    assert plan.count("SortMergeJoin(skew=true)") == 4
    assert "partial_min" in plan


def test_join_with_aggregate_splits_skewed_partitions(spark, inputs, plan_of):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "'Cup' AS comp",
        "DATE'2025-12-20' AS air_date",
        "IF(id % 9 = 0, string(id), 'A') AS home",
        "'B' AS away",
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in plan_of(join_on(df, df.groupBy("home").count(), ["home"]))
        assert "skew=true" in plan_of(
            look_up(df, parse_latest_responses(inputs["lookup_responses"]), "left")
        )


def measure_shuffle_bytes(df):
    """Run the query and return the total shuffle bytes written by its Exchange nodes."""

    def sum_bytes(node):
        metric = (
            node.metrics().get("shuffleBytesWritten")
            if node.nodeName() == "Exchange"
            else None
        )
        children = node.children()
        return (metric.get().value() if metric else 0) + sum(
            sum_bytes(children.apply(i)) for i in range(children.size())
        )

    with settings(
        df.sparkSession, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        df.collect()
        return sum_bytes(df._jdf.queryExecution().executedPlan())


def test_lookup_shuffles_only_requested_responses(spark):
    def measure_lookup_shuffle(num_keys, num_responses):
        body = F.format_string(
            make_response_body(("%d", "no"))[:-1] + ', "note": "%s"}',
            "id",
            F.expr("sha2(string(id), 512)"),
        )
        key_expr = "concat('Cup_2025-12-20_', id, '_vs_B') AS lookup_key"
        bodies_df = spark.range(num_responses).withColumn("body", body)
        responses_df = bodies_df.selectExpr(
            "id AS response_id",
            key_expr,
            "TIMESTAMP_NTZ'2025-12-15' AS fetched_at",
            "body",
        )
        request_exprs = (
            "'Cup' AS comp",
            "DATE'2025-12-20' AS air_date",
            "string(id - 1) AS home",
            "'B' AS away",
        )
        outcomes_df = look_up_outcomes(
            spark.range(num_keys).selectExpr(*request_exprs), responses_df
        )
        assert to_multiset(outcomes_df.selectExpr("status", "fixture_id = home")) == {
            ("live", True): num_keys - 1,
            ("error", None): 1,
        }
        return measure_shuffle_bytes(outcomes_df)

    baseline_bytes = measure_lookup_shuffle(num_keys=500, num_responses=5000)
    assert (
        measure_lookup_shuffle(num_keys=500, num_responses=200_000)
        < 1.2 * baseline_bytes
    )
    assert (
        measure_lookup_shuffle(num_keys=4000, num_responses=200_000)
        > 5 * baseline_bytes
    )


@pytest.mark.parametrize(
    "blocks, most_passing", [(2**19, 3000), (64, 3500), (1, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, blocks, most_passing):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 7) AS number", "string(id % 5) AS text"
    )
    passing = set(
        to_tuples(
            apply_bloom_filter(
                df, df.filter("number IS NULL OR number < 3000"), blocks
            ),
            "number",
        )
    )
    assert (
        passing >= {(None,), *((n,) for n in range(3000) if n != 7)}
        and len(passing) <= most_passing
    )


@pytest.mark.parametrize("shuffle_partitions", ["3", "8", "21"])
def test_bucketed_join_does_not_shuffle_link_table(
    spark, store, plan_of, shuffle_partitions
):
    def make_links(*range_args):
        return spark.range(*range_args).selectExpr(
            "string(id % 3) AS fixture_id", "string(id) AS channel"
        )

    init_link_table(store, make_links(3000))
    with scratch_scope(), settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": shuffle_partitions}
    ):
        insert_links(store, DAILY, with_null_run(make_links(3000, 3100)), [NO_RUN], 1)
        candidates_df = materialize(
            make_links(2900, 3200).withColumn("turn", F.explode(F.lit([1, 2])))
        )
        new_links_df = select_new_links(
            candidates_df, store[LINKS].read(in_buckets=True), ["turn"]
        )
        assert to_multiset(new_links_df, *LINK) == to_multiset(make_links(3100, 3200))
        plan = plan_of(new_links_df)
    # The candidate side of the join is printed first and ends at its FileScan.
    link_side = plan[plan.index("FileScan") : plan.index("Bucketed: true")]
    assert "SortMergeJoin" in plan and "Exchange" not in link_side
    assert not spark.catalog.listTables(pattern="airledger_*")


def test_top_n_applies_partial_limit_before_shuffle(inputs, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(top_n_per_group(inputs["raw_listings"], ["sport"], ["seq"], 5, "n")),
    )


def test_slot_clashes_on_skewed_channel_are_counted_without_pairwise_join(spark):
    slots_df = spark.range(200_000).selectExpr(
        *(
            "DATE'2025-12-15' AS snapshot_date",
            "DATE'2025-12-20' AS air_date",
            "'Stream' AS channel",
        ),
        "IF(id % 2 = 0, '19:00', '19:20') AS time_text",
        "string(id % 2) AS home",
        "string(id) AS away",
    )
    assert to_multiset(find_slot_clashes(slots_df), "clashes", "nearest_minutes") == {
        (100_000, 20): 200_000
    }


def test_identical_sets_and_hot_item_do_not_cause_join_explosion(spark):
    items_expr = "IF(owner % 3 = 0, sequence(0, 9), array_append(sequence(10 * owner, 10 * owner + 8), 0))"
    members_df = (
        spark.range(90_000)
        .selectExpr("id AS owner")
        .withColumn("item", F.explode(F.expr(items_expr)))
    )
    assert list(
        to_multiset(
            find_similar_groups(members_df, SIMULCAST_SIMILARITY), "component"
        ).values()
    ) == [30_000]


@pytest.fixture
def joined_rows(monkeypatch):
    row_counts = []

    def join_and_count(*args):
        joined_df = tiled_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(similar_sets, "tiled_join", join_and_count)
    return row_counts


def make_mirror_feeds(spark, num_identical, num_near_duplicates):
    """Build feeds of 100 items each. Each near-duplicate feed replaces one shared item with a unique one."""
    items_expr = f"transform(sequence(0, 99), item -> IF(id < {num_near_duplicates} AND item = id % 100, 100 + id, item))"
    return spark.range(num_identical + num_near_duplicates).selectExpr(
        "id AS owner", f"explode({items_expr}) AS item"
    )


def test_grouping_near_duplicate_feeds_keeps_join_output_linear(spark, joined_rows):
    groups_df = find_similar_groups(
        make_mirror_feeds(spark, 3000, 3000), SIMULCAST_SIMILARITY
    )
    assert list(to_multiset(groups_df, "component").values()) == [6000]
    assert sum(joined_rows) < 3 * 3000 * 100


def test_similar_pairs_join_output_is_proportional_to_result_size(spark, joined_rows):
    pair_counts_df = (
        find_similar_pairs(make_mirror_feeds(spark, 1000, 1000), SIMULCAST_SIMILARITY)
        .groupBy("shared")
        .count()
    )
    assert dict(to_tuples(pair_counts_df)) == {
        100: 499_500,
        99: 1_000_000 + 4500,
        98: 495_000,
    }
    assert sum(joined_rows) < 3 * 2000 * 2000 / 2


def test_set_cover_materializes_members_once_then_only_owners(spark, monkeypatch):
    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr(set_cover, "materialize", materialize_and_count)
    items_expr = "explode(sequence(100 * id, 100 * id + 199)) AS item"
    cover_df = set_cover.greedy_cover(
        spark.range(5).selectExpr("0 AS problem", "id AS owner", items_expr)
    )
    assert sorted(to_tuples(cover_df, "owner")) == [(0,), (2,), (4,)]
    assert row_counts[0] == 1000 and max(row_counts[1:]) <= 5


def test_task_retries_during_write_do_not_duplicate_or_lose_rows(spark, store):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost executor")

    df = spark.range(60_000, numPartitions=3).selectExpr(
        "id", "spark_partition_id() AS run", "'all' AS grp"
    )
    df = df.mapInArrow(fail_first_attempt, df.schema)
    assert to_multiset(
        number_sorted_runs(df, ["grp"], "place").selectExpr("place - id")
    ) == {(0,): 60_000}

    table = store[TableSpec("ids", "id bigint")]
    table.replace(df)
    assert sorted(to_tuples(table.read())) == [(n,) for n in range(60_000)]
