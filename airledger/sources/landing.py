"""Discover the dates in a scraped table and read selected dates without a full scan.

If the table is partitioned by ``snapshot_date``, the dates come from its folder names. Otherwise the store keeps a
ledger of the dates in each file, so a file is scanned once on arrival and again only when one of its dates is read.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.schemas import INPUT_TABLES
from airledger.sources.files import FileSystem, without_globs
from airledger.sources.inputs import InputTables, spread
from airledger.sources.store import Store, TableSpec

LEDGER_SCHEMA = "file_url string, size bigint, modified_at bigint, days array<date>"

# A file overwritten in place has a different size or modification time and is treated as new.
_FILE_METADATA_EXPRS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "unix_micros(_metadata.file_modification_time)",
)


def list_day_folders(fs: FileSystem, root: str, prefix: str = "") -> dict[date, str]:
    """Return the non-empty folders named ``<prefix>YYYY-MM-DD``, keyed by date."""
    matches = (
        re.fullmatch(rf"{prefix}(\d{{4}}-\d\d-\d\d)", name) for name in fs.names(root)
    )
    folders = {
        date.fromisoformat(match[1]): f"{root}/{match[0]}" for match in matches if match
    }
    return {day: folder for day, folder in folders.items() if not fs.is_empty(folder)}


class LandedTable:
    """A point-in-time view of ``guide_pages`` or ``raw_listings``. Like Spark's file index, holds an entry per file."""

    def __init__(self, store: Store, inputs: InputTables, name: str):
        self._spark = store.spark
        self._files = FileSystem(store.spark)
        self._root = inputs.path(name)
        self._schema = StructType.fromDDL(INPUT_TABLES[name])
        self._ledger = store[TableSpec(f"landed_files/{name}", LEDGER_SCHEMA)]
        self._unsaved: list[tuple] | None = None
        folders = list_day_folders(self._files, self._root, "snapshot_date=")
        self._paths = {
            day: [folder] for day, folder in folders.items()
        } or self._files_by_day()

    def days(self) -> list[date]:
        return sorted(self._paths)

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the rows for ``days``, repartitioning if needed to parallelize expensive per-row work."""
        days = sorted(self._paths.keys() & days)
        paths = {path for day in days for path in self._paths[day]}
        return spread(
            self._scan(paths)
            .where(F.col("snapshot_date").isin(days))
            .select(*self._schema.names)
        )

    def remember(self) -> None:
        """Persist pending ledger updates. This is a separate step so that a rejected run writes nothing."""
        if self._unsaved is not None:
            schema = to_arrow_schema(self._ledger.schema)
            entries = pa.Table.from_pylist(
                [dict(zip(schema.names, entry)) for entry in self._unsaved], schema
            )
            self._ledger.replace(self._spark.createDataFrame(entries).coalesce(1))
            self._unsaved = None

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        if not self._files.is_file(self._root):
            reader = reader.option("basePath", self._root)
        return reader.parquet(*sorted(map(without_globs, paths)))

    def _files_by_day(self) -> dict[date, list[str]]:
        paths_by_day = defaultdict(list)
        for (file_url, _, _), days in self._days_by_file().items():
            for day in days:
                paths_by_day[day].append(unquote(file_url))
        return paths_by_day

    def _days_by_file(self) -> dict[tuple[str, int, int], list[date]]:
        """Return the dates in each file. Listing opens no files, and only the date column of new files is read."""
        current_files = set(
            map(
                tuple,
                self._spark.read.format("binaryFile")
                .load(self._root)
                .selectExpr(*_FILE_METADATA_EXPRS)
                .collect(),
            )
        )
        stored_ledger = (
            {row[:3]: row.days for row in self._ledger.read().collect()}
            if self._ledger.partitions()
            else {}
        )
        if current_files == stored_ledger.keys():
            return stored_ledger
        new_df = self._scan(
            unquote(file_url) for file_url, _, _ in current_files - stored_ledger.keys()
        )
        new_days_by_url = dict(
            new_df.groupBy(_FILE_METADATA_EXPRS[0])
            .agg(F.collect_set("snapshot_date"))
            .collect()
        )
        ledger = {
            file: (
                stored_ledger[file]
                if file in stored_ledger
                else new_days_by_url.get(file[0], [])
            )
            for file in current_files
        }
        self._unsaved = [(*file, days) for file, days in ledger.items()]
        return ledger
