"""Projection of columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, without re-evaluating them in downstream filters or joins.

    Predicate pushdown inlines a column's expression into the filter, so each row would be parsed several times.
    The generator used here blocks pushdown for the new columns; filters on other columns are still pushed down.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))
