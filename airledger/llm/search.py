"""Exact top-k search by inner product, with cover trees over both the queries and the data.

A shared set of centers partitions both sides into cells, the top level of the trees. Each cell is split into blocks of
bounded size, and each block is indexed as a cover tree. A query block first searches one data block in its own cell,
which gives every query a lower bound on its k-th score. Other data blocks are pruned unless their bounding ball could
contain a better match. The remaining block pairs are partitioned into tiles, within which each data block searched
tightens the bounds for the next.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import map_slices
from airledger.llm.cover_tree import (
    LEAF_SIZE,
    NO_SCORE,
    OVERFLOW,
    TOLERANCE,
    CoverTree,
    Neighbours,
    build_tree,
    select_centers,
    search_trees,
)
from airledger.llm.frames import hash_sample
from airledger.operators.joins import deal_out, join_on
from airledger.operators.ranking import top_n_per_group
from airledger.sources.scratch import materialize

BLOCK_ROWS = 8192
TILE_ROWS = 1 << 17

# A block id holds the cell in its high 32 bits and the index within the cell in its low bits. Index 0 is the home block.
_HOME = "shiftleft(bigint(cell), 32)"

# The top-level centers are fitted on a sample. This only affects pruning; every row is indexed and searched.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 16

_INDEX_SCHEMA = (
    "cell int, block bigint, center array<double>, radius double, tree binary"
)
_RESULT_SCHEMA = "block bigint, floors array<bigint>, query_id array<bigint>, vec_id array<bigint>, score array<bigint>"


def quantize_vector(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double because the result may overflow a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    block_rows: int = BLOCK_ROWS,
    leaf_size: int = LEAF_SIZE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and a ``vector`` of whole numbers of any magnitude, as integers or doubles; other
    columns are ignored. A query never matches its own id, ties go to the smaller id, and with fewer than ``k``
    candidates all are returned. Scores are exact, and the job fails if a score in the result would overflow a long.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Short vectors are zero-padded.
    Data rows with duplicate ids are separate candidates; queries are deduplicated by id, keeping the
    lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    data = materialize(_filter_valid_vectors(data))
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    width = data.union(queries).select(F.max(F.size("vector"))).first()[0] or 1
    num_data_rows = data.count()
    centers = _fit_centers(
        data, width, min(ceil(num_data_rows / block_rows), MAX_CELLS)
    )
    query_trees, data_trees = (
        _build_index(df, centers, block_rows, leaf_size) for df in (queries, data)
    )
    data_trees = data_trees.toDF(*(f"data_{name}" for name in data_trees.columns))

    home_pairs = query_trees.selectExpr(
        "block AS tile", "block", f"{_HOME} AS data_block", "0D AS bound"
    )
    unbounded_queries = query_trees.withColumn(
        "floors", F.lit(None).cast("array<bigint>")
    )
    initial_matches = materialize(_search(home_pairs, unbounded_queries, data_trees, k))
    bounded_queries = query_trees.join(
        initial_matches.select("block", "floors"), "block"
    )

    query_tiles = queries.count() // tile_rows + 1
    data_tiles = max(
        num_data_rows // tile_rows + 1,
        data.sparkSession.sparkContext.defaultParallelism // query_tiles,
    )
    tile = F.expr(
        f"pmod(xxhash64(block), {query_tiles}) * {data_tiles} + pmod(xxhash64(data_block), {data_tiles})"
    )
    candidate_pairs = materialize(
        _candidate_block_pairs(bounded_queries, data_trees, len(centers)).withColumn(
            "tile", tile
        )
    )
    matches = initial_matches.union(
        _search(candidate_pairs, bounded_queries, data_trees, k)
    )
    matches = matches.selectExpr("inline(arrays_zip(query_id, vec_id, score))")

    overflow_error = F.raise_error(
        F.format_string(
            "The score of %d for query %d is too large", "vec_id", "query_id"
        )
    )
    score = (
        F.when(F.abs("score") < OVERFLOW, F.col("score"))
        .otherwise(overflow_error)
        .alias("score")
    )
    ranked = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", score)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_floating = rows.select("vector").dtypes[0][1] in (
        "array<float>",
        "array<double>",
    )
    vector = F.col("vector").cast("array<double>" if is_floating else "array<bigint>")
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return rows.select(F.col("vec_id").cast("long"), vector).filter(
        F.col("vec_id").isNotNull() & is_finite
    )


def _dot_product(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix


def _fit_centers(data: DataFrame, width: int, num_cells: int) -> np.ndarray:
    sample = hash_sample(data, "vec_id", num_cells * SAMPLE_PER_CELL).toArrow()
    if not sample.num_rows:
        return np.zeros((1, width))
    points = _to_matrix(sample["vector"].combine_chunks(), width).astype(np.float64)
    return points[select_centers(points, 0, 0.0, num_cells)[0]]


def _build_index(
    rows: DataFrame, centers: np.ndarray, block_rows: int, leaf_size: int
) -> DataFrame:
    """Build one cover tree per block. Large cells are split by id, so blocks stay small even if all vectors are equal."""
    width = centers.shape[1]
    half_squared_norms = (centers**2).sum(axis=1) / 2

    def find_nearest_center(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.argmax(
                _to_matrix(vectors, width).astype(np.float64) @ centers.T
                - half_squared_norms,
                axis=1,
            )
        )

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        tree = build_tree(
            block["vec_id"].to_numpy(),
            _to_matrix(block["vector"].combine_chunks(), width),
            leaf_size,
        )
        root = {
            "center": [tree.center[0]],
            "radius": tree.radius[:1],
            "tree": [tree.to_bytes()],
        }
        return pa.table(
            {"cell": block["cell"][:1], "block": block["block"][:1], **root}
        )

    rows_with_cell = rows.withColumn(
        "cell", map_slices(find_nearest_center, "int", F.col("vector"))
    )
    blocks_per_cell = rows_with_cell.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("parts")
    )
    block_id = F.expr(f"{_HOME} + pmod(xxhash64(vec_id, vector), parts)")
    rows_with_block = join_on(rows_with_cell, blocks_per_cell, ["cell"]).withColumn(
        "block", block_id
    )
    return materialize(
        rows_with_block.groupBy("block").applyInArrow(build_block_tree, _INDEX_SCHEMA)
    )


def _candidate_block_pairs(
    queries: DataFrame, data: DataFrame, num_cells: int
) -> DataFrame:
    """Return the unsearched block pairs that can't be pruned by their root bounds, without reading any trees."""
    queries = queries.select(
        *("cell", "block", "center", "radius"),
        F.sqrt(_dot_product("center", "center")).alias("length"),
        F.coalesce(F.array_min("floors"), F.lit(NO_SCORE)).alias("worst"),
        F.explode(F.sequence(F.lit(0), F.lit(num_cells - 1))).alias("data_cell"),
    )
    data = data.drop("data_tree").withColumn(
        "data_length", F.sqrt(_dot_product("data_center", "data_center"))
    )
    max_gain = F.expr(
        f"(length + radius) * (data_length + data_radius) * {1 + TOLERANCE}D - length * data_length"
    )
    return (
        deal_out(queries, "data_cell")
        .join(data, "data_cell")
        .withColumn(
            "bound",
            F.greatest(
                _dot_product("center", "data_center") + max_gain, F.lit(float(NO_SCORE))
            ),
        )
        .filter(f"data_block != {_HOME} AND bound >= worst")
        .select("block", "data_block", "bound")
    )


def _search(pairs: DataFrame, queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """Return the k-th scores and matches per ``tile`` and query block. Each tree is sent to a tile only once."""

    def search_tile(query_blocks: pa.Table, data_blocks: pa.Table) -> pa.Table:
        data_trees = {
            row["data_block"]: CoverTree.from_bytes(row["data_tree"])
            for row in data_blocks.to_pylist()
        }
        rows = []
        for block in query_blocks.to_pylist():
            query_tree = CoverTree.from_bytes(block["tree"])
            lower_bounds = block["floors"] and np.array(block["floors"])
            matches = Neighbours(
                np.full((len(query_tree.ids), k), NO_SCORE),
                np.zeros((len(query_tree.ids), k), np.int64),
                0,
            )
            # A cell can have no data, because rounding error may assign even its center's own vector to another cell.
            for data_block_id in filter(data_trees.__contains__, block["partners"]):
                matches = search_trees(
                    query_tree, data_trees[data_block_id], k, lower_bounds, matches
                )
            query, rank = np.nonzero(matches.scores > NO_SCORE)
            arrays = (
                matches.scores[:, -1],
                query_tree.ids[query],
                matches.ids[query, rank],
                matches.scores[query, rank],
            )
            rows.append((block["block"], *arrays))
        return pa.table(
            list(map(list, zip(*rows))),
            ["block", "floors", "query_id", "vec_id", "score"],
        )

    blocks_by_bound = F.sort_array(
        F.collect_list(F.struct("bound", "data_block")), asc=False
    )["data_block"]
    query_side = pairs.groupBy("tile", "block").agg(blocks_by_bound.alias("partners"))
    query_side = query_side.join(queries.select("block", "tree", "floors"), "block")
    data_side = pairs.selectExpr("tile AS data_tile", "data_block").distinct()
    data_side = deal_out(
        data_side.join(data.select("data_block", "data_tree"), "data_block"),
        "data_tile",
    )
    return (
        deal_out(query_side, "tile")
        .groupBy("tile")
        .cogroup(data_side.groupBy("data_tile"))
        .applyInArrow(search_tile, _RESULT_SCHEMA)
    )
