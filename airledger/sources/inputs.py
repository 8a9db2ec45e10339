"""Read input tables from ``<folder>/<name>.parquet``, which can be a single file or a folder of files."""

from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.errors import SchemaError, UnknownGroupError
from airledger.operators.aliases import Aliases
from airledger.schemas import INPUT_TABLES
from airledger.session import run_concurrently
from airledger.sources.files import FileSystem, without_globs


class InputTables:
    """Reads the tables in a folder with their declared schemas, e.g. ``inputs["raw_listings"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize expensive per-row work."""
        return spread(self[name])

    def listings(self) -> DataFrame:
        return self.spread("raw_listings")

    def aliases(self, groups: Iterable[str] | None = None) -> Aliases:
        """Return the aliases for ``groups``, which must exist, or for all groups by default."""
        aliases = Aliases(
            self["channel_aliases"], self["comp_aliases"], self["team_aliases"]
        )
        return (
            aliases
            if groups is None
            else aliases.for_groups(get_group_names(aliases, groups))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Streaming rejects a single file's literal path but accepts a glob. Partition discovery needs a literal path.
        is_file = FileSystem(self.spark).is_file(self.path(name))
        return reader.parquet(
            f"{self.folder}/{{{name}.parquet}}" if is_file else self.path(name)
        )

    def check(self, *names: str) -> None:
        """Validate the tables against their declared schemas, raising one error that lists every mismatch."""
        if errors := list(
            chain(
                *run_concurrently(
                    self.spark, *(partial(self._problems, name) for name in names)
                )
            )
        ):
            raise SchemaError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        """Return a table's schema errors. For a folder, check the latest file, where schema drift appears first."""
        fs = FileSystem(self.spark)
        path = self.path(name)
        reader = self.spark.read
        if fs.exists(path) and not fs.is_file(path):
            files_df = self.spark.read.format("binaryFile").load(path)
            reader = reader.option("basePath", path)
            path = files_df.select(F.max_by("path", "modificationTime")).first()[0]
        if not (path and fs.exists(path)):
            return [f"{name} is missing"]
        actual_types = dict(reader.parquet(without_globs(path)).dtypes)
        return [
            f"{name}.{field.name} should be {expected} but is {actual}"
            for field in StructType.fromDDL(INPUT_TABLES[name])
            if (expected := field.dataType.simpleString())
            != (actual := actual_types.get(field.name, "missing"))
        ]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table by its ID (the first column) if it has fewer splits than there are cores.

    Large tables already have enough splits and aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality partition column, such as date or group."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def scrape_days(df: DataFrame) -> list[date]:
    return collect_distinct_values(df, "snapshot_date")


def get_latest_snapshot_date(df: DataFrame) -> date:
    """Return the latest snapshot date. An empty table has no rows for any date, so the fallback is arbitrary."""
    return df.selectExpr("max(snapshot_date)").collect()[0][0] or date(1970, 1, 1)


def get_group_names(
    aliases: Aliases, requested: Iterable[str] | None = None
) -> list[str]:
    """Return the groups that track at least one competition, or ``requested``, which must be a subset of them."""
    groups = collect_distinct_values(aliases.comps, "grp")
    selected_groups = set(groups if requested is None else requested)
    if unknown_groups := sorted(selected_groups.difference(groups)):
        raise UnknownGroupError(
            f"There are no competition aliases for {', '.join(unknown_groups)}"
        )
    return sorted(selected_groups)
