from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from airledger.llm import search
from airledger.llm.cover_tree import CoverTree, build_tree, search_trees
from airledger.llm.queries import nearest_vectors
from airledger.llm.search import top_k
from tests.llm.corpus import add_conflicting_columns, write_corpus
from tests.support import to_tuples


def generate_vectors(kind, count=600):
    rng = np.random.default_rng(8)
    return {
        "uniform": rng.integers(-30, 30, (count, 24)),
        "clustered": np.eye(8, dtype=int)[rng.integers(0, 8, count)] * 1000
        + rng.integers(-9, 9, (count, 8)),
        "tied": rng.integers(-1, 2, (count, 3)),
        "equal": np.full((count, 4), -5),
        "huge": 2**29 + rng.integers(0, 3, (count, 4)),
    }[kind]


def table(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.int64()))])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def find_top_k_brute_force(queries, data, k):
    expected = []
    for query_id, query in queries:
        candidates = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("kind", ["uniform", "clustered", "tied", "equal", "huge"])
def test_multi_block_search_matches_brute_force(spark, kind):
    data = list(enumerate(generate_vectors(kind).tolist()))
    result_df = top_k(
        table(spark, data[::5]), table(spark, data), k=7, block_rows=70, leaf_size=4
    )
    assert sorted(to_tuples(result_df)) == find_top_k_brute_force(data[::5], data, 7)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (3, [5]),
        (-4, [-1, -1, 9]),
        (7, [2**40]),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, [*valid_rows, (None, [1]), (5, None), (6, [None])]),
        "cell",
        "score",
    )
    assert sorted(to_tuples(top_k(vectors_df, vectors_df))) == find_top_k_brute_force(
        dict(valid_rows).items(), valid_rows, 20
    )
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(
    spark, tmp_path
):
    small_vectors = [(vec_id, [vec_id / 64, 0.0, 0.0]) for vec_id in range(41, 60)]
    large_vectors = [
        (1, [4e7, 0.0, 0.0]),
        (2, [1.0, 2.0**100, -(2.0**100)]),
        (3, [-(2.0**120), 0.0, 0.0]),
    ]
    vectors = [(0, [1.0, 1.0, 1.0]), *large_vectors, *small_vectors]
    quantized = [(vec_id, [int(64 * x) for x in vector]) for vec_id, vector in vectors]
    result_df = nearest_vectors(spark, write_corpus(tmp_path, vectors=vectors))
    assert sorted(to_tuples(result_df)) == find_top_k_brute_force(
        quantized[:1], quantized, 20
    )
    with pytest.raises(
        SparkRuntimeException, match="score of 3 for query 0 is too large"
    ):
        nearest_vectors(spark, write_corpus(tmp_path, vectors=vectors[:4])).collect()


@pytest.mark.parametrize("kind", ["uniform", "clustered", "tied"])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(kind):
    tree = CoverTree.from_bytes(
        build_tree(np.arange(600), generate_vectors(kind), leaf_size=4).to_bytes()
    )
    assert (
        np.array_equal(tree.vectors, generate_vectors(kind)[tree.ids])
        and len(set(tree.ids)) == 600
    )
    for center, radius, start, size, first_child, n_children in zip(*tree[2:]):
        assert np.linalg.norm(
            tree.vectors[start : start + size] - center, axis=1
        ).max() == pytest.approx(radius)
        if n_children:
            assert (
                np.array_equal(tree.center[first_child], center)
                and tree.size[first_child : first_child + n_children].sum() == size
            )
            distances = [
                np.linalg.norm(a - b)
                for a, b in combinations(
                    tree.center[first_child : first_child + n_children], 2
                )
            ]
            assert min(distances) > radius / 1.3


def test_distant_nodes_are_pruned():
    vectors = generate_vectors("clustered", 4000)
    ids = np.arange(4000)
    result = search_trees(
        build_tree(ids[::4], vectors[::4]), build_tree(ids, vectors), k=5
    )
    assert result.scores_computed < 1000 * 4000 / 6


@pytest.fixture
def searched_pairs(monkeypatch):
    """Record (tile, query block, data block) for each pair in the local and cross-block search passes."""
    pairs_by_pass = []
    original_search = search._search

    def search_spy(pairs_df, *args):
        pairs_by_pass.append(to_tuples(pairs_df, "tile", "block", "data_block"))
        return original_search(pairs_df, *args)

    monkeypatch.setattr(search, "_search", search_spy)
    return pairs_by_pass


def test_distant_block_pairs_are_pruned(spark, searched_pairs):
    vectors_df = table(spark, enumerate(generate_vectors("clustered", 1600).tolist()))
    assert top_k(vectors_df, vectors_df, k=3, block_rows=100).count() == 4800
    n_local_pairs, n_cross_block_pairs = map(len, searched_pairs)
    assert n_cross_block_pairs < n_local_pairs**2 / 5


def test_data_tree_is_sent_once_per_query_tile(spark, searched_pairs):
    data = list(enumerate(generate_vectors("uniform").tolist()))
    result_df = top_k(
        table(spark, data[::5]), table(spark, data), k=3, block_rows=20, tile_rows=100
    )
    assert sorted(to_tuples(result_df)) == find_top_k_brute_force(data[::5], data, 3)
    tiles, _, data_blocks = zip(*searched_pairs[1])
    assert (
        len(set(zip(tiles, data_blocks)))
        <= 2 * len(set(data_blocks))
        < len(data_blocks) / 5
    )
