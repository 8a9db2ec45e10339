"""Tests comparing the distributed algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airledger.operators import graphs
from airledger.operators.dedup import keep_first, keep_last
from airledger.operators.joins import tiled_join
from airledger.operators.ranking import with_row_number
from airledger.operators.set_cover import greedy_cover
from airledger.operators.similar_sets import find_similar_groups, find_similar_pairs
from airledger.operators.similar_texts import find_similar_texts
from airledger.sources.scratch import materialize
from tests.brute_force import (
    edit_distance,
    compute_greedy_cover,
    compute_hop_distances,
    find_connected_components,
)
from tests.support import to_multiset, make_df, disable_partition_coalescing, to_tuples

EDGES_SCHEMA = "node bigint, other bigint"


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def graph_writes(monkeypatch):
    writes = []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: writes.append(df) or materialize(df)
    )
    return writes


def components(rows):
    members = defaultdict(set)
    for node, component in rows:
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_keep_first_and_keep_last_treat_null_keys_as_equal(spark):
    df = make_df(
        spark,
        "n int, key string, note string",
        [(2, None, "b"), (1, None, "a"), (None, "k", "c"), (5, "k", None)],
    )
    assert set(to_tuples(keep_first(df, ["key"], ["n"]))) == {
        (1, None, "a"),
        (None, "k", "c"),
    }
    assert set(to_tuples(keep_last(df, ["key"], ["n"]))) == {
        (2, None, "b"),
        (5, "k", None),
    }


def test_row_numbers_match_window_function_when_groups_span_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 301) AS grp",
        "nullif(xxhash64(id) % 9, 0) AS n",
    )
    order_by = [F.desc_nulls_first("n"), "id"]
    with disable_partition_coalescing(spark):
        numbered_df = with_row_number(df, ["grp"], order_by, "place", start=1)
    assert to_multiset(numbered_df) == to_multiset(
        df.withColumn(
            "place", F.row_number().over(Window.partitionBy("grp").orderBy(*order_by))
        )
    )


def test_connected_components_converge_quickly_on_chain_star_and_random_edges(
    spark, rng, graph_writes
):
    random_edges = [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)
    ]
    edges = [
        *pairwise(range(1000)),
        *((2000, leaf) for leaf in range(2001, 3000)),
        *random_edges,
        (9000, 9000),
    ]
    assert components(
        to_tuples(graphs.connected_components(make_df(spark, EDGES_SCHEMA, edges)))
    ) == find_connected_components(edges)
    assert len(graph_writes) < 20


@pytest.mark.parametrize("nearest_only", [False, True])
def test_seed_distances_on_long_chains_cycles_and_branches(
    spark, rng, graph_writes, nearest_only
):
    bidirectional_edges = [
        *pairwise(range(1000, 1200)),
        *pairwise(reversed(range(1000, 1200))),
    ]
    random_edges = [
        (rng.randrange(2000, 2030), rng.randrange(2000, 2030)) for _ in range(50)
    ]
    edges = [
        *pairwise(range(300)),
        *bidirectional_edges,
        *pairwise([500, 501, 502, 500]),
        *pairwise([600, 601, 602, 600]),
        *random_edges,
    ]
    seeds = [
        (299, "end"),
        (150, "mid"),
        (1000, "b"),
        (1100, "a"),
        (601, "loop"),
        (2000, "y"),
        (2001, "x"),
        (2002, "x"),
    ]

    expected = {}
    for seed, label in seeds:
        for node, hops in compute_hop_distances(
            seed, [edge[::-1] for edge in edges]
        ).items():
            key = node if nearest_only else (node, label)
            expected[key] = min(
                expected.get(key, (hops, label, node)), (hops, label, node)
            )
    distances_df = graphs.distances_to_seeds(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node bigint, label string", seeds),
        nearest_only,
    )
    assert to_multiset(distances_df, "hops", "label", "node") == Counter(
        expected.values()
    )
    assert len(graph_writes) < 30


def test_seed_distances_converge_quickly_on_deep_layered_graph(spark, graph_writes):
    edges = [
        (2 * depth + a, 2 * depth + 2 + b)
        for depth in range(250)
        for a in (0, 1)
        for b in (0, 1)
    ]
    seeds_df = make_df(
        spark, "node bigint, label string", [(500, "left"), (501, "right")]
    )
    distances_df = graphs.distances_to_seeds(
        make_df(spark, EDGES_SCHEMA, edges), seeds_df
    ).filter("hops > 0")
    assert to_multiset(distances_df) == Counter(
        (node, label, 250 - node // 2)
        for node in range(500)
        for label in ("left", "right")
    )
    assert len(graph_writes) <= 20


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = spark.range(900).selectExpr(
        "id AS a", "IF(id < 600, 0, nullif(id % 50, 7)) AS key"
    )
    right_df = left_df.selectExpr("a AS b", "key").filter("key != 9")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=64)
    assert to_multiset(joined_df, "a", "b") == to_multiset(
        left_df.join(right_df, "key"), "a", "b"
    )
    assert (
        max(to_multiset(joined_df.select(F.spark_partition_id())).values())
        < 600 * 600 / 4
    )


@pytest.fixture
def sets(rng):
    base_sets = [set(rng.sample(range(60), rng.randint(3, 25))) for _ in range(15)]
    variants = [
        rng.choice(base_sets) ^ set(rng.sample(range(90), rng.randint(0, 4))) | {-1}
        for _ in range(120)
    ]
    return dict(
        enumerate(
            [
                *variants,
                set(range(100, 110)),
                set(range(100, 108)),
                set(range(100, 105)),
                {200},
                {200},
            ]
        )
    )


def make_members_df(spark, sets):
    return make_df(
        spark,
        "owner int, item int",
        [(owner, item) for owner, items in sets.items() for item in items],
    )


def find_expected_pairs(sets, threshold, min_size):
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= min_size]
    return [
        (a, b)
        for a, b in combinations(eligible_owners, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_pairs_match_brute_force(spark, sets, threshold):
    expected = Counter(
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in find_expected_pairs(sets, threshold, 5)
    )
    assert (
        to_multiset(
            find_similar_pairs(
                make_members_df(spark, sets), threshold, min_size=5
            ).drop("similarity")
        )
        == expected
    )


def test_similar_groups_include_identical_sets(spark, sets):
    groups_df = find_similar_groups(
        make_members_df(spark, sets), Fraction(4, 5), min_size=5
    )
    assert components(
        to_tuples(groups_df, "owner", "component")
    ) == find_connected_components(find_expected_pairs(sets, Fraction(4, 5), 5))


def test_similar_texts_match_brute_force_across_lengths(spark, rng):
    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [0, 1, 2, 3, 5, 8, 8, 20, 20, 158, 159, 160, 161, 162, 163, 400]
    right = {
        (scope, "".join(rng.choices("abé 😀", k=length)))
        for scope in "xy"
        for length in lengths
    }
    left = {(scope, add_typos(text)) for scope, text in sorted(right) for _ in range(5)}
    expected = Counter(
        (scope, a, b, distance)
        for scope, a in left
        for other_scope, b in right
        if scope == other_scope
        and abs(len(a) - len(b)) <= 2
        and (distance := edit_distance(a, b)) <= 2
    )
    assert (
        to_multiset(
            find_similar_texts(
                *(
                    make_df(spark, "scope string, text string", side)
                    for side in (left, right)
                )
            )
        )
        == expected
    )


def test_greedy_cover_matches_sequential_implementation(spark, rng):
    rows = [
        (problem, rng.randrange(12), rng.randrange(25))
        for problem in range(20)
        for _ in range(rng.randint(1, 60))
    ]
    rows += [(99, owner, owner + offset) for owner in range(8) for offset in (0, 1)]
    cover_df = greedy_cover(make_df(spark, "problem int, owner int, item int", rows))
    assert to_multiset(cover_df) == Counter(compute_greedy_cover(rows))
