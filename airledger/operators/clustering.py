"""K-means over sparse vectors of any dimension, stored as rows of ``owner``, ``feature`` and ``value`` in [0, 1].

Centers are also stored as rows, so only one number per center is collected to the driver. Fixed-point sums and
hash-based sampling make the result independent of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airledger.operators.joins import join_on
from airledger.sources.scratch import materialize

_NUM_SEED_TRIALS = 6
_FIXED_POINT_SCALE = 2**50


def k_means(vectors: DataFrame, k: int) -> DataFrame:
    """Assign each owner a ``cluster`` in ``[0, k)``. Fewer than ``k`` distinct vectors yield fewer clusters.

    ``vectors`` must be cheap to rescan, and each owner's values must sum to at most 1. Iteration stops when the
    centers' squared norms repeat. Each iteration lowers the cost, so barring rounding errors they can only
    repeat those of the previous iteration.
    """
    seeds = _select_seeds(vectors, k)
    if not seeds:
        return vectors.withColumn("cluster", F.lit(0))
    centers, sq_norms = _centers_from_seeds(vectors, seeds)
    seen_sq_norms = []
    while sq_norms not in seen_sq_norms:
        seen_sq_norms.append(sq_norms)
        nearest = F.array_min(
            F.array(*(F.expr(f"struct(gap_{i} AS gap, {i} AS at)") for i in sq_norms))
        )["at"]
        assignments = _squared_distances(vectors, centers, sq_norms).select(
            "owner", nearest.alias("cluster")
        )
        clustered = join_on(vectors, assignments, ["owner"])
        totals = clustered.groupBy("cluster", "feature").agg(
            F.expr("sum(CAST(value AS decimal(19, 18))) AS total")
        )
        cluster_stats = join_on(
            totals, assignments.groupBy("cluster").count(), ["cluster"]
        )
        centers = materialize(
            cluster_stats.selectExpr(
                "cluster", "feature", "double(total) / count AS mean"
            )
        )
        sq_norms = dict(
            centers.groupBy("cluster")
            .agg(F.expr(_fixed_point_sum("mean * mean")))
            .collect()
        )
    return clustered


def _fixed_point_sum(expr: str) -> str:
    return f"sum(bigint({expr} * {_FIXED_POINT_SCALE}))"


def _select_seeds(vectors: DataFrame, k: int) -> list[Row]:
    """Select seeds with greedy k-means++: sample owners weighted by squared distance and add the lowest-cost one."""
    owners = vectors.groupBy("owner").agg(
        F.expr(_fixed_point_sum("value * value")).alias("square")
    )
    seeds = owners.orderBy(F.xxhash64("owner"), "owner").take(1)
    while 0 < len(seeds) < k:
        min_dist = F.array_min(F.array(*(f"gap_{i}" for i in range(len(seeds)))))
        uniform = (
            F.pmod(F.xxhash64(F.lit(len(seeds)), "owner"), F.lit(2**30)) + 0.5
        ) / 2**30
        sampled = (
            _squared_distances(vectors, *_centers_from_seeds(vectors, seeds))
            .filter(min_dist > 0)
            .orderBy(-F.ln(uniform) / min_dist, "owner")
        )
        if not (trials := sampled.select("owner", "square").take(_NUM_SEED_TRIALS)):
            break
        new_dists = (
            F.least(min_dist, f"gap_{len(seeds) + i}").cast("decimal(28, 0)")
            for i in range(len(trials))
        )
        costs = (
            _squared_distances(
                vectors, *_centers_from_seeds(vectors, [*seeds, *trials])
            )
            .select(*map(F.sum, new_dists))
            .first()
        )
        seeds.append(trials[costs.index(min(costs))])
    return seeds


def _centers_from_seeds(
    vectors: DataFrame, seeds: Sequence[Row]
) -> tuple[DataFrame, dict[int, int]]:
    """Return the seed vectors as cluster centers, along with their squared norms."""
    owners = [seed.owner for seed in seeds]
    cluster = (F.array_position(F.lit(owners), F.col("owner")) - 1).alias("cluster")
    centers = vectors.filter(F.col("owner").isin(owners)).select(
        cluster, "feature", F.col("value").alias("mean")
    )
    return centers, dict(enumerate(seed.square for seed in seeds))


def _squared_distances(
    vectors: DataFrame, centers: DataFrame, sq_norms: dict[int, int]
) -> DataFrame:
    """Compute each owner's squared norm and its squared distance ``gap_n`` to each center."""
    means = centers.groupBy("feature").agg(
        *(F.expr(f"max(IF(cluster = {i}, mean, 0)) AS at_{i}") for i in sq_norms)
    )
    owner_sq_norm = _fixed_point_sum("value * value")
    dists = (
        f"{owner_sq_norm} + {sq_norms[i]}L - 2 * {_fixed_point_sum(f'value * nvl(at_{i}, 0)')} AS gap_{i}"
        for i in sq_norms
    )
    by_owner = join_on(vectors, means, ["feature"], "left").groupBy("owner")
    return by_owner.agg(F.expr(f"{owner_sq_norm} AS square"), *map(F.expr, dists))
