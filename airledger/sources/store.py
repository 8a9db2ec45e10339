"""Parquet result tables with atomic partition overwrites.

Spark's built-in partition overwrite keeps stale rows when the new partition is empty, can't distinguish an
empty partition from a missing one, and loses data if interrupted. Instead, each write goes to a new folder and
is committed by a small index file, written last, that maps each partition to its folder:

    <table>/data/write=000000002-<id>/snapshot_date=2025-12-22/part-*.parquet
    <table>/index/000000002.json

A partition is committed if and only if the latest index lists it. Files are partitioned by the first partition
column and sorted by the rest, which avoids a small file per group and task. Data is never deleted;
``Table.unused_folders`` lists the folders a retention job can remove. Only one writer per table is supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from airledger.sources.buckets import BucketLayout
from airledger.sources.files import FileSystem
from airledger.sources.inputs import collect_distinct_values
from airledger.sources.scratch import create_scratch_folder

# A partition key: a single value, or a tuple of values if the table has multiple partition columns.
Partition = Hashable

# The partition key of an unpartitioned table.
WHOLE_TABLE = ()

# Maximum number of folders a full-sized task can write to before its output files become too small.
_FOLDERS_PER_TASK = 32


@dataclass(frozen=True)
class TableSpec:
    """A stored table's name, schema and partitioning. Values of the first partition column must be path-safe.

    Large tables can set ``compression`` to override the session's Parquet codec, unless they are bucketed.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    compression: str | None = None


class PartitionWrite(NamedTuple):
    """Index entry for a partition's latest write: its ID, label and number of partitions written to the same folder."""

    write: str
    label: str
    has_rows: bool
    folder_partitions: int = 0

    @property
    def version(self) -> int:
        return int(self.write.split("-")[0])


def _to_partition_tuple(partition: Partition) -> tuple:
    return partition if isinstance(partition, tuple) else (partition,)


def build_partition_filter(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a filter for the given partitions in a form that supports predicate pushdown."""
    keys = {_to_partition_tuple(partition) for partition in partitions}
    condition, num_combinations = F.lit(bool(keys)), 1
    for column, values in zip(columns, map(set, zip(*keys))):
        in_values = F.col(column).isin(sorted(values - {None}))
        condition &= (in_values | F.isnull(column)) if None in values else in_values
        num_combinations *= len(values)
    if len(keys) < num_combinations:
        composite_keys = [
            "/".join(str(value) for value in key if value is not None) for key in keys
        ]
        condition &= F.concat_ws("/", *columns).isin(composite_keys)
    return condition


class Table:
    """A stateless handle to a stored table. Every call reads the latest index."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.partition_by = spec.partition_by
        self.schema = StructType.fromDDL(spec.schema)
        self._bucket_by = spec.bucket_by
        self._options = {"compression": spec.compression} if spec.compression else {}
        self._files = FileSystem(spark)

    def partitions(self) -> dict[Partition, PartitionWrite]:
        """Return the index entries of all committed partitions, including empty ones."""
        if not (version := self._newest_version()):
            return {}
        entries = json.loads(self._files.read_text(self._index_file(version)))
        return {
            self._partition(entry.pop("values")): PartitionWrite(**entry)
            for entry in entries
        }

    def missing(self, partitions: Iterable[Partition]) -> list[Partition]:
        committed = self.partitions()
        return [partition for partition in partitions if partition not in committed]

    def read(
        self, partitions: Iterable[Partition] | None = None, in_buckets: bool = False
    ) -> DataFrame:
        """Read the given partitions (default: all) at the current version. Later writes don't affect the result.

        ``in_buckets`` lets Spark join a bucketed table without a shuffle until the enclosing ``scratch_scope`` exits.
        """
        index = self.partitions()
        selected = (
            index
            if partitions is None
            else {p: index[p] for p in partitions if p in index}
        )
        folders = {
            p: f"write={entry.write}/{self._folder_name(p)}"
            for p, entry in selected.items()
            if entry.has_rows
        }
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        folder_counts = Counter(folders.values())
        schema = StructType(list(self.schema)).add("write", "string")
        if in_buckets:
            df = self._buckets().scan(
                schema, ("write", *self.partition_by[:1]), folder_counts
            )
        else:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/data"
            )
            df = reader.parquet(
                *(f"{self.path}/data/{folder}" for folder in sorted(folder_counts))
            )
        # A folder may also contain rows from unselected or superseded partitions.
        if any(
            folder_counts[folder] != selected[partition].folder_partitions
            for partition, folder in folders.items()
        ):
            active_keys = [
                (selected[partition].write, *_to_partition_tuple(partition))
                for partition in folders
            ]
            df = df.filter(
                build_partition_filter(("write", *self.partition_by), active_keys)
            )
        return df.select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (WHOLE_TABLE,),
        label: str = "",
        order: Sequence[Column | str] = (),
        is_clustered: bool = False,
        instead_of: Iterable[Partition] = (),
        has_full_tasks: bool = False,
    ) -> None:
        """Atomically overwrite ``partitions`` with the matching rows of ``df``. Those with no rows become empty.

        ``order`` sorts each partition's rows across all of its files. Set ``is_clustered`` to skip a shuffle when
        each task's rows already span only a few partitions. Partitions in ``instead_of`` are dropped in the same
        commit. Set ``has_full_tasks`` when ``df`` comes directly from a scan or shuffle, so Spark has already sized
        its tasks; it is then reshuffled only if there are many output folders.
        """
        partitions = list(dict.fromkeys(partitions))
        if not partitions:
            return
        index = self.partitions()
        folder_counts = Counter(map(self._folder_name, partitions))
        version = 1 + max((entry.version for entry in index.values()), default=0)
        write_id = f"{version:09d}-{uuid.uuid4().hex[:8]}"
        df = df.filter(build_partition_filter(self.partition_by, partitions)).select(
            *self.schema.names
        )
        if self._bucket_by:
            self._buckets().write(
                df, self._write_folder(write_id), self.partition_by[:1]
            )
        else:
            has_few_folders = len(folder_counts) <= (
                _FOLDERS_PER_TASK if has_full_tasks else 1
            )
            df = self._arrange(df, order, is_clustered or has_few_folders)
            df.write.options(**self._options).partitionBy(
                *self.partition_by[:1]
            ).parquet(self._write_folder(write_id))

        written_folders = {"", *self._files.names(self._write_folder(write_id))}
        for partition in instead_of:
            del index[partition]
        for partition in partitions:
            folder = self._folder_name(partition)
            index[partition] = PartitionWrite(
                write_id, label, folder in written_folders, folder_counts[folder]
            )
        entries = [
            {"values": _to_partition_tuple(partition), **entry._asdict()}
            for partition, entry in index.items()
        ]
        self._files.write_text(
            self._index_file(version), json.dumps(entries, default=str)
        )

    def upsert(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> None:
        """Upsert ``df``, rewriting only the affected partitions.

        ``merge_fn`` reduces the union of existing and new rows to one row per key. If it ignores duplicates and
        row order, so does the upsert. ``df`` is evaluated twice, and the table must have exactly one partition column.
        """
        (partition_col,) = self.partition_by
        df = df.select(*self.schema.names)
        affected_partitions = collect_distinct_values(df, partition_col)
        self.replace(
            merge_fn(self.read(affected_partitions).unionByName(df)),
            affected_partitions,
            label,
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes, which are safe to delete while no job is running."""
        active_write_ids = {entry.write for entry in self.partitions().values()}
        write_ids = (
            name.removeprefix("write=")
            for name in self._files.names(f"{self.path}/data")
        )
        return [
            self._write_folder(write_id)
            for write_id in write_ids
            if write_id not in active_write_ids
        ]

    def _arrange(
        self, df: DataFrame, order: Sequence[Column | str], is_clustered: bool
    ) -> DataFrame:
        if order:
            return df.orderBy(*self.partition_by, *order)
        if not self.partition_by:
            return df
        if not is_clustered:
            # Rebalance so that tasks don't each write to every folder; Spark still splits skewed partitions.
            df = df.hint("rebalance", self.partition_by[0])
        return df.sortWithinPartitions(*self.partition_by)

    def _newest_version(self) -> int:
        """Find the latest index version. Versions are consecutive, so exponential search avoids listing all files."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._index_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _index_file(self, version: int) -> str:
        return f"{self.path}/index/{version:09d}.json"

    def _buckets(self) -> BucketLayout:
        return BucketLayout(self.spark, self.path, self._bucket_by)

    def _write_folder(self, write_id: str) -> str:
        return f"{self.path}/data/write={write_id}"

    def _partition(self, values: list) -> Partition:
        typed_values = tuple(
            (
                date.fromisoformat(value)
                if value and self.schema[column].dataType == DateType()
                else value
            )
            for column, value in zip(self.partition_by, values)
        )
        return typed_values[0] if len(typed_values) == 1 else typed_values

    def _folder_name(self, partition: Partition) -> str:
        if partition == WHOLE_TABLE:
            return ""
        value = _to_partition_tuple(partition)[0]
        return f"{self.partition_by[0]}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


class Store:
    """The output folder of a deployment. ``store[SPEC]`` returns the table for that spec.

    Without a ``root``, it uses an empty scratch folder that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.folder(spec.name), spec)
