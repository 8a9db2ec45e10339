"""DataFrame helpers that avoid name collisions between an operator's internal columns and its input columns."""

import pickle
import uuid

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# JSON serialization defaults to millisecond precision for timestamps.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def append_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {name: F.col(temp_col)[name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_row_key(rows: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and add its 128-bit content hash as ``row_key``.

    Unlike an id, the key is never null and is shared only by exact duplicates. Unlike a generated row number, it is
    stable across scans. Results can therefore be computed on a narrow projection and joined back on this key.
    """
    return rows.select(F.struct("*").alias("row")).withColumn(
        "row_key", F.unhex(F.md5(F.to_json("row", _FULL_PRECISION_TIMESTAMP_OPTIONS)))
    )


def join_original_rows(results: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each result to its original ``row`` on ``row_key``. Original rows are deduplicated before the shuffle."""
    return with_row_key(rows).dropDuplicates(["row_key"]).join(results, "row_key")


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows by hashing ``key``. Only about ``2 * size`` rows are sorted."""
    bucket = F.pmod(F.xxhash64(key), F.lit(max(rows.count(), 1)))
    return rows.filter(bucket < 2 * size).orderBy(bucket, *rows.columns).limit(size)


def split_top_by_weight(
    rows: DataFrame, weight_col: str, size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to ``size`` rows with the highest weights, for broadcasting, and the rest (``None`` if all fit).

    Weights must be positive. The threshold comes from a histogram with a few hundred buckets, which avoids sorting
    the rows and keeps equal weights together.
    """
    bucket = F.floor(8 * F.log2(weight_col))
    for bucket_id, count in sorted(
        rows.groupBy(bucket).count().collect(), reverse=True
    ):
        if (size := size - count) < 0:
            return rows.filter(bucket > bucket_id), rows.filter(bucket <= bucket_id)
    return rows, None


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package together with its class definition.

    A regular broadcast pickles the class by reference, and executors may not be able to import it.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
