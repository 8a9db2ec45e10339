"""Row numbering within groups that are too large for a single task.

A window function would shuffle each group to one task. Instead, a range sort splits the groups into evenly sized
sorted runs, and a row's number is its position in its run plus the lengths of the group's preceding runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import join_on
from airledger.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, in the given order and beginning at ``start``."""
    sorted_runs = df.orderBy(*group_cols, *order_by).withColumn(
        "run", F.spark_partition_id()
    )
    return number_sorted_runs(sorted_runs, group_cols, output_col, start)


def number_sorted_runs(
    df: DataFrame, group_cols: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add row numbers to rows that are already sorted.

    The ``run`` column orders the runs within a group. Each run must be read by a single task as consecutive rows.
    """
    # Materialize so that the aggregation and the join below see the same generated IDs.
    df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    preceding_runs = (
        Window.partitionBy(*group_cols)
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_stats = df.groupBy(*group_cols, "run").agg(
        F.count("*").alias("length"), F.min("serial").alias("first_serial")
    )
    offset = F.coalesce(F.sum("length").over(preceding_runs), F.lit(0)) - F.col(
        "first_serial"
    )
    offsets = materialize(run_stats.select(*group_cols, "run", offset.alias("shift")))
    numbered = join_on(df, offsets, [*group_cols, "run"], "left").withColumn(
        output_col, F.expr(f"serial + shift + {start}")
    )
    return numbered.drop("run", "serial", "shift")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    A window is safe here: with this filter Spark keeps only ``limit`` rows per group and task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
