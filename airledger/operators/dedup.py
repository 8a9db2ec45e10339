"""Deduplicate by key using aggregates. Map-side aggregation means a hot key shuffles only one row per task.

All key comparisons are null-safe.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_PER_BUCKET = 16


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Nulls sort first and the remaining columns break ties."""
    return _deduplicate_by(df, keys, order_by, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order_by``. Nulls sort first and the remaining columns break ties."""
    return _deduplicate_by(df, keys, order_by, F.max)


def keep_first_per_day(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    date_col: str,
    dates: Collection[date | None],
) -> DataFrame:
    """Filter to ``dates`` and apply ``keep_first`` by ``keys`` and ``date_col``.

    Dates are bucketed so that a key that recurs daily is shuffled once per bucket, with an array slot for each day.
    The date is recovered from the slot's offset rather than stored in each row.
    """
    sorted_dates = sorted(set(dates) - {None})
    df = df.filter(
        F.col(date_col).isin(sorted_dates) | (F.isnull(date_col) & F.lit(None in dates))
    )
    if None in dates or (bucket_size := min(len(sorted_dates), _DAYS_PER_BUCKET)) < 2:
        return keep_first(df, [date_col, *keys], order_by)
    offset = F.datediff(date_col, F.lit(sorted_dates[0]))
    row = F.struct(
        *order_by,
        *(
            column
            for column in df.columns
            if column not in {*keys, *order_by, date_col}
        ),
    )
    slots = F.array(
        *(F.min(F.when(offset % bucket_size == i, row)) for i in range(bucket_size))
    )
    buckets = df.groupBy(
        *reversed(keys), (offset - offset % bucket_size).alias("run_start")
    ).agg(slots.alias("kept"))
    return (
        buckets.selectExpr(*keys, "run_start", "posexplode(kept) AS (place, own)")
        .filter("own IS NOT NULL")
        .select("*", "own.*")
        .withColumn(
            date_col, F.date_add(F.lit(sorted_dates[0]), F.expr("run_start + place"))
        )
        .select(*df.columns)
    )


def _deduplicate_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    columns = df.columns
    sort_cols = [
        *order_by,
        *(
            column
            for column in columns
            if column not in keys and column not in order_by
        ),
    ]
    # This is a sort aggregate. Keys are listed coarse to fine, so reverse them to compare the most selective first.
    deduplicated = df.groupBy(*reversed(keys)).agg(
        agg_func(F.struct(*sort_cols)).alias("kept")
    )
    return deduplicated.selectExpr(
        *(column if column in keys else f"kept.{column}" for column in columns)
    )
