"""Joins where both inputs scale with data volume and may have skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024


def join_on(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named key columns.

    No broadcast is forced: Spark chooses between a broadcast and a shuffle join based on input size.
    Adaptive Query Execution (AQE) then splits skewed partitions of ``rows`` across tasks, unless the join
    shares a shuffle with an aggregation on the same keys immediately before or after it. Null-safe joins
    never share that shuffle, so use this function next to such an aggregation.
    """
    key_aliases = {key: f"lookup_side_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data, fixing the partition count so AQE won't coalesce by size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting both sides to spread hot keys across tasks.

    AQE detects skew by input size, so it misses keys with few input rows but many output pairs. This join
    splits each key's Cartesian product into tiles of about ``tile_rows`` rows per side and repartitions by
    join key and tile. Rows with a null key never match, and each input is read twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    tile_counts = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.expr(f"int(ceil(count_if(is_left) / {tile_rows})) AS left_tiles"),
            F.expr(f"int(ceil(count_if(NOT is_left) / {tile_rows})) AS right_tiles"),
        )
        .filter("left_tiles > 0 AND right_tiles > 0")
    )
    salted_keys = [*keys, "left_tile", "right_tile"]

    # The planner underestimates a small table's size after explode and would broadcast it without the merge hints.
    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = join_on(df, tile_counts.hint("merge"), keys).select(
            *df.columns,
            F.pmod(F.hash(*df.columns), F.col(f"{side}_tiles")).alias(f"{side}_tile"),
            F.expr(
                f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile"
            ),
        )
        return deal_out(salted, *salted_keys)

    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left").hint("merge"), salted_keys
    )
    return joined.drop("left_tile", "right_tile")
