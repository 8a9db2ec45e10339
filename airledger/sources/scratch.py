"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to one in the warehouse, which executors also share."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` (or, without one, the application) exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), "airledger")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


def allocate_scratch_table_name(spark: SparkSession) -> str:
    """Return a unique external table name. Its catalog entry is dropped when the enclosing ``scratch_scope`` exits."""
    table_name = f"airledger_{uuid.uuid4().hex}"
    if scope := _scope.get():
        scope.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
    return table_name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit, so that they don't accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write ``rows`` to a scratch folder and read it back, so that it is computed only once.

    Besides truncating the lineage, this gives the planner the table's actual size to compare with the broadcast
    threshold and enables column pruning downstream. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.options(**options).mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver garbage collection, which Spark waits for before removing finished jobs' shuffle files."""
    spark.sparkContext._jvm.System.gc()
