"""Read guide pages landed as HTML files in their original encoding.

    <folder>/2025-12-23/<channel>.<page_id>.html

The channel key is percent-encoded. A key too long for a file name is split, and its leading chunks become folders
whose names end in ``=``.
"""

import re
from collections.abc import Iterable
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.charsets import decoded
from airledger.operators.joins import deal_out
from airledger.sources.csv_files import percent_decode
from airledger.sources.files import FileSystem, without_globs
from airledger.sources.landing import list_day_folders

_MAX_NAME_LENGTH = 200
_PAGE_PATH_PATTERN = r"/(\d{4}-\d\d-\d\d)/((?:[^/]+=/)*[^/]+)\.(-?\d+)\.html\z"
_EMPTY_KEY = "%"


def build_page_file_path(day: date, channel: str, page_id: int) -> str:
    """Return the path of a fetched page, relative to the landing folder."""
    key = quote(channel, safe="") or _EMPTY_KEY
    chunks = (
        key[start : start + _MAX_NAME_LENGTH]
        for start in range(0, len(key), _MAX_NAME_LENGTH)
    )
    # Spark treats names starting with a dot or an underscore as hidden.
    escaped_chunks = (
        re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):02X}", chunk)
        for chunk in chunks
    )
    return f"{day}/{'=/'.join(escaped_chunks)}.{page_id}.html"


class PageFolder:
    """A landing folder of page files. Dates come from folder names, so only files for requested dates are opened."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folders = list_day_folders(FileSystem(spark), str(root).rstrip("/"))

    def days(self) -> list[date]:
        return sorted(self._folders)

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read pages for ``days`` as ``page_id``, ``snapshot_date``, ``channel``, ``html`` and detected ``encoding``.

        Files that don't match the naming pattern are ignored. Spark reads too few small files per task to amortize the
        Python call overhead, so the raw bytes are repartitioned into the session's shuffle partitions before decoding.
        """
        folders = [
            without_globs(self._folders[day])
            for day in sorted(self._folders.keys() & days)
        ]
        reader = self._spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.html"
        )
        day, key, page_id = (
            F.regexp_extract("path", _PAGE_PATH_PATTERN, group) for group in (1, 2, 3)
        )
        channel = F.when(key == _EMPTY_KEY, "").otherwise(
            percent_decode(F.replace(key, F.lit("=/")))
        )
        files_df = reader.load(folders).select(
            page_id.try_cast("bigint").alias("page_id"),
            day.try_cast("date").alias("snapshot_date"),
            channel.alias("channel"),
            "content",
        )
        pages_df = deal_out(
            files_df.filter("page_id IS NOT NULL"),
            "snapshot_date",
            "channel",
            "page_id",
        )
        pages_df = pages_df.withColumn("content", decoded(F.col("content")))
        return pages_df.select("page_id", "snapshot_date", "channel", "content.*")
