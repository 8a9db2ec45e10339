"""Read and write daily snapshots as date-stamped CSV files, e.g. ``scraped_2025_12_22.csv``."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import MissingSnapshotError
from airledger.schemas import CANONICAL_COLUMNS, DayAndGroup
from airledger.sources.csv_files import (
    decode_group_folder,
    encode_group_folder,
    percent_decode,
    write_csv_files,
)
from airledger.sources.csv_records import read_csv_by_position
from airledger.sources.files import FileSystem
from airledger.sources.inputs import InputTables, scrape_days
from airledger.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Map CSV headers to DataFrame column names for raw and resolved snapshots.
RAW_FIELDS = {
    "date": "date_text",
    "time": "time_text",
    "sport": "sport",
    "teams": "teams",
    "comp": "comp",
    "channel": "channel",
}
RESOLVED_FIELDS = dict(
    zip(("date", "time", "sport", "channel", "comp", "ht", "at"), CANONICAL_COLUMNS)
)
RESOLVED_SUFFIX = "_df"


def file_name(day: date, suffix: str = "") -> str:
    return f"scraped_{day:%Y_%m_%d}{suffix}.csv"


def parse_date_from_path(path: Column) -> Column:
    return F.translate(
        F.substring(F.substring_index(path, "/scraped_", -1), 1, 10), "_", "-"
    ).cast("date")


class DailyCsvFolder:
    """A folder containing one CSV file per day."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self._files = FileSystem(spark)
        self._root = str(root)
        self._suffix = suffix

    def write(
        self,
        rows: DataFrame,
        day: str,
        days: Sequence[date],
        fields: Mapping[str, str],
        order: Sequence[Column | str],
    ) -> None:
        """Write or overwrite one file per date in ``days``, even if it has no rows. ``day`` names the date column."""
        paths = {value.isoformat(): file_name(value, self._suffix) for value in days}
        rows = rows.filter(F.col(day).isin(*days))
        write_csv_files(
            rows,
            self._root,
            F.col(day).cast("string"),
            paths,
            fields,
            order,
            replace=True,
        )

    def days(self) -> list[date]:
        return sorted(self._current())

    def paths(self, days: Sequence[date] | None = None) -> list[str]:
        paths_by_day = self._current()
        days = sorted(paths_by_day if days is None else set(days))
        if missing := [str(day) for day in days if day not in paths_by_day]:
            raise MissingSnapshotError(
                f"{self._root} has no snapshot for {', '.join(missing)}"
            )
        return [paths_by_day[day] for day in days]

    def _current(self) -> dict[date, str]:
        pattern = re.compile(rf"scraped_(\d{{4}})_(\d\d)_(\d\d){self._suffix}\.csv")
        matches = filter(None, map(pattern.fullmatch, self._files.names(self._root)))
        return {
            date(*map(int, match.groups())): f"{self._root}/{match[0]}"
            for match in matches
        }


def write_raw_csv(
    listings: DataFrame, root: str, days: Sequence[date] | None = None
) -> None:
    """Write raw listings in scrape order, one snapshot per day. Snapshots for other days are left unchanged."""
    days = scrape_days(listings) if days is None else days
    DailyCsvFolder(listings.sparkSession, root).write(
        listings, "snapshot_date", days, RAW_FIELDS, ["seq"]
    )


def read_raw_csv(
    spark: SparkSession, root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read raw snapshots, adding ``snapshot_date`` and ``row_no``, the record's position in its daily file.

    Rename ``row_no`` to ``seq`` to get the scrape order required for resolution.
    """
    df = _read_days(spark, DailyCsvFolder(spark, root).paths(days), RAW_FIELDS)
    return df.select("snapshot_date", "row_no", *RAW_FIELDS.values())


def _read_days(
    spark: SparkSession, paths: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    df = read_csv_by_position(spark, paths, list(fields.values()), header=list(fields))
    return df.withColumn("snapshot_date", parse_date_from_path(F.col("file_url")))


def _build_resolved_path(day: date, grp: str) -> str:
    return f"{encode_group_folder(grp)}/logs/{file_name(day, RESOLVED_SUFFIX)}"


def write_resolved_csv(
    snapshots: DataFrame,
    root: str,
    partitions: Iterable[DayAndGroup],
    order: Sequence[Column | str],
) -> None:
    """Write or replace each (day, group) as ``<root>/<group>/logs/scraped_YYYY_MM_DD_df.csv``, the empty ones too."""
    paths = {f"{day}/{grp}": _build_resolved_path(day, grp) for day, grp in partitions}
    file_key = F.concat_ws("/", "snapshot_date", "grp")
    write_csv_files(
        snapshots, root, file_key, paths, RESOLVED_FIELDS, order, replace=True
    )


def find_resolved_partitions(
    spark: SparkSession, root: str, partitions: Iterable[DayAndGroup]
) -> list[DayAndGroup]:
    """Return the given (day, group) partitions for which a resolved CSV file exists."""
    fs = FileSystem(spark)
    return [
        partition
        for partition in partitions
        if fs.exists(f"{root}/{_build_resolved_path(*partition)}")
    ]


def read_resolved_csv(
    spark: SparkSession,
    root: str,
    partitions: Sequence[DayAndGroup],
    strict: bool = False,
) -> DataFrame:
    """Read the given (day, group) partitions into one DataFrame, with ``row_no`` as the position within each file.

    Missing files are logged and skipped, or raise ``MissingSnapshotError`` if ``strict`` is set.
    """
    existing = find_resolved_partitions(spark, root, set(partitions))
    if missing := ", ".join(
        _build_resolved_path(*partition)
        for partition in sorted(set(partitions) - set(existing))
    ):
        if strict:
            raise MissingSnapshotError(f"{root} has no {missing}")
        log.warning("Skipping missing snapshots: %s", missing)
    df = _read_days(
        spark,
        [f"{root}/{_build_resolved_path(*partition)}" for partition in existing],
        RESOLVED_FIELDS,
    )
    folder = F.substring_index(
        F.substring_index("file_url", "/logs/scraped_", 1), "/", -1
    )
    df = df.withColumns(
        {
            "grp": decode_group_folder(percent_decode(folder)),
            "air_date": F.col("air_date").cast("date"),
        }
    )
    return df.select("grp", "snapshot_date", "row_no", *CANONICAL_COLUMNS)


def raw_snapshot_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw listings as daily CSV snapshots and read them back with row numbers."""
    root = output_dir or create_scratch_folder(spark)
    write_raw_csv(InputTables(spark, data_dir)["raw_listings"], root)
    return read_raw_csv(spark, root)
