"""Bucketing for stored tables, so that joins on the bucket keys never shuffle the bucketed table.

Spark reads bucket metadata only from its catalog. The table is registered as an external table for as long as a job
needs it, so the store remains a plain folder and needs no metastore.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.sources.files import FileSystem
from airledger.sources.scratch import scratch_scope, allocate_scratch_table_name


class BucketLayout:
    """Bucket layout of the table at ``path``. The first writer's shuffle partition count sets the bucket count."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._path = path
        self._keys = keys
        fs = FileSystem(spark)
        bucket_count_path = f"{path}/buckets.txt"
        if not fs.exists(bucket_count_path):
            fs.write_text(
                bucket_count_path, spark.conf.get("spark.sql.shuffle.partitions")
            )
        self.count = int(fs.read_text(bucket_count_path))

    @scratch_scope()
    def write(self, rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        """Write one sorted file per bucket and partition into a new folder."""
        writer = rows.repartition(self.count, *self._keys).write.partitionBy(
            *partition_by
        )
        writer = writer.bucketBy(self.count, *self._keys).sortBy(*self._keys)
        writer.saveAsTable(
            allocate_scratch_table_name(self._spark), "parquet", path=folder
        )

    def scan(
        self, schema: StructType, partition_by: Sequence[str], folders: Iterable[str]
    ) -> DataFrame:
        """Read ``column=value/...`` partitions. The result is valid until the enclosing ``scratch_scope`` exits."""
        table_name = allocate_scratch_table_name(self._spark)
        self._spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({', '.join(partition_by)})"
            f" CLUSTERED BY ({', '.join(self._keys)}) INTO {self.count} BUCKETS"
            f" LOCATION {_quote_sql_literal(f'{self._path}/data')}"
        )
        self._spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(map(_build_partition_clause, folders))}"
        )
        # Any partition filter makes the planner compute file size statistics, which it needs to choose a join strategy.
        return self._spark.table(table_name).filter(f"{partition_by[0]} IS NOT NULL")


def _build_partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=", 1) for segment in folder.strip("/").split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_literal(value)}' for column, value in partition_spec)})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
