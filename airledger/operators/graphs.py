"""Graph algorithms as iterative joins. Edges have ``node`` and ``other`` columns of the same sortable type.

Each iteration is materialized, which truncates lineage and lets a job survive the loss of an executor.
Neighbours are aggregated, never collected, so a node may have any degree. The shortest-path search hints sort-merge
joins: its many tables each look small enough to broadcast, but together would exhaust one machine's memory.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.dedup import keep_first
from airledger.operators.joins import join_on
from airledger.operators.ranking import top_n_per_group
from airledger.session import run_concurrently
from airledger.sources.scratch import materialize

# Maximum shortcuts per node and path length. They only save iterations: the original edges are always traversed.
_MAX_SHORTCUTS = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops."""
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return edges.filter("node != other").selectExpr(both_directions)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the representative node of its ``component``.

    Uses randomized contraction: each iteration merges every node into the member of its neighbourhood that ranks
    first under a new hash. This shrinks any graph by a constant factor, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). On alternate iterations a node
    cannot choose itself, which merges all the leaves of a star at once.
    """
    edges = materialize(symmetrize_edges(edges).distinct())
    levels = []
    while not levels or not edges.isEmpty():
        node_rank, other_rank = (
            f"struct(xxhash64({len(levels)}, {col}) AS rank, {col} AS name)"
            for col in ("node", "other")
        )
        candidate = (
            other_rank if len(levels) % 2 else f"least({node_rank}, {other_rank})"
        )
        leaders = edges.groupBy("node").agg(F.expr(f"min({candidate}).name AS leader"))
        levels.append(leaders)
        partly_contracted = join_on(edges, leaders, ["node"]).selectExpr(
            "other AS node", "leader AS other"
        )
        contracted = join_on(partly_contracted, leaders, ["node"]).selectExpr(
            "leader AS node", "other"
        )
        edges = materialize(contracted.filter("node != other").distinct())

    components = levels.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(levels):
        resolved = join_on(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def distances_to_seeds(
    edges: DataFrame, seeds: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Compute the shortest directed distance in ``hops`` from each ``node`` to each reachable seed ``label``.

    ``seeds`` has ``node`` and ``label``. With ``nearest_only`` a node keeps only its nearest label, the smallest
    on a tie. Each iteration propagates and writes only improved distances. It also joins pairs of shortcuts (path
    doubling), including across branches, so chains and ladder graphs take O(log n) iterations.
    """
    keys, order_by = (
        (["node"], ["hops", "label"]) if nearest_only else (["label", "node"], ["hops"])
    )
    one_hop_paths = (
        edges.filter("node != other")
        .selectExpr("node", "other AS end", "1L AS length")
        .distinct()
    )
    new_paths, distances = _materialize_both(
        one_hop_paths, seeds.selectExpr("node", "label", "0L AS hops")
    )
    old_paths = new_paths.limit(0)
    frontier = distances
    # Cap the doublings: a shortest path cannot exceed the edge count, but a path around a cycle could double forever.
    doublings_left = new_paths.count().bit_length()
    while not frontier.isEmpty():
        candidates = (
            _propagate_distances(new_paths, distances)
            .union(_propagate_distances(old_paths, frontier))
            .withColumn("is_new", F.lit(True))
        )
        best = keep_first(
            candidates.union(distances.withColumn("is_new", F.lit(False))),
            keys,
            [*order_by, "is_new"],
        )
        old_paths = old_paths.union(new_paths)
        doublings_left = doublings_left - 1
        if doublings_left > 0:
            frontier, new_paths = _materialize_both(
                best.filter("is_new").drop("is_new"), _double_paths(new_paths)
            )
        else:
            frontier = materialize(best.filter("is_new").drop("is_new"))
            new_paths = new_paths.limit(0)
        distances = distances.union(frontier)
    return keep_first(distances, keys, order_by).selectExpr(
        "node", "label", "int(hops) AS hops"
    )


def _materialize_both(first: DataFrame, second: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        first.sparkSession, partial(materialize, first), partial(materialize, second)
    )


def _propagate_distances(paths: DataFrame, distances: DataFrame) -> DataFrame:
    return join_on(
        paths, distances.withColumnRenamed("node", "end").hint("merge"), ["end"]
    ).selectExpr("node", "label", "length + hops AS hops")


def _double_paths(paths: DataFrame) -> DataFrame:
    """Self-join paths to double their length, sampling per node to limit fan-out at high-degree nodes."""

    def sample(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, ["node"], [F.xxhash64("end", "length"), "end"], _MAX_SHORTCUTS, "place"
        ).drop("place")

    joined = join_on(
        sample(paths),
        sample(paths).selectExpr("node AS end", "end AS beyond").hint("merge"),
        ["end"],
    )
    return sample(
        joined.selectExpr("node", "beyond AS end", "2 * length AS length")
        .filter("node != end")
        .distinct()
    )
