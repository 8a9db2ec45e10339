"""Import the CSV archive of resolved snapshots written by legacy installations ("desks").

The files contain many kinds of malformed records, some of which Spark's CSV reader would silently repair. Each line
is therefore validated against a strict pattern, and invalid lines are quarantined with their raw text.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import parse_iso_date
from airledger.operators.projection import compute_once
from airledger.operators.ranking import number_sorted_runs
from airledger.schemas import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from airledger.session import run_concurrently
from airledger.sources.csv_files import percent_decode
from airledger.sources.csv_records import read_lines, split_fields
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize
from airledger.sources.snapshot_csv import RESOLVED_FIELDS
from airledger.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

_LINE_ID_SCHEMA = "file_path string, line_no int, grp string, snapshot_date date"
ARCHIVED_ROWS = TableSpec(
    "archived_rows", f"{_LINE_ID_SCHEMA}, {CANONICAL_SCHEMA}", ("snapshot_date", "grp")
)
DAMAGED_LINES = TableSpec(
    "damaged_lines",
    f"{_LINE_ID_SCHEMA}, status string, line string",
    ("snapshot_date", "grp"),
)
IMPORTED_FILES = TableSpec(
    "imported_files",
    "file_path string, grp string, snapshot_date date",
    ("snapshot_date", "grp"),
)
IGNORED_FILES = TableSpec("ignored_files", "file_path string")

_SNAPSHOT_PATH_PATTERN = r"\A([^/]+)/([^/]+)/logs/scraped_(\d{4}_\d\d_\d\d)_df\.csv\z"


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``<root>/<desk>/<group>/logs`` into ``file_path`` and ``csv_text`` columns.

    Each line becomes a row, with its offset in ``lines_before``, so that large files can be processed in parallel.
    """
    lines_df = number_sorted_runs(
        read_lines(spark, [f"{root}/*/*/logs/*.csv"]), ["file_url"], "lines_before"
    )
    return lines_df.select(
        percent_decode(F.substring_index("file_url", "/", -4)).alias("file_path"),
        F.concat("line", F.lit("\n")).alias("csv_text"),
        F.col("lines_before").cast("int"),
    )


def add_path_columns(files_df: DataFrame) -> DataFrame:
    """Extract ``desk``, ``grp`` and ``snapshot_date`` from the path. The date is null for non-snapshot files."""
    desk, grp, date_text = (
        F.regexp_extract("file_path", _SNAPSHOT_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    return files_df.withColumns(
        {
            "desk": desk,
            "grp": grp,
            "snapshot_date": parse_iso_date(F.translate(date_text, "_", "-")),
        }
    )


def filter_snapshot_files(files_df: DataFrame) -> DataFrame:
    return add_path_columns(files_df).filter("snapshot_date IS NOT NULL")


def ignored_files(files_df: DataFrame) -> DataFrame:
    return (
        add_path_columns(files_df).filter("snapshot_date IS NULL").select("file_path")
    )


def parse_lines(snapshot_files_df: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into a row with ``line_no``, ``line`` and ``status``.

    The status is ``bad_fields``, ``bad_date`` or ``ok``. The seven canonical columns are populated only for ``ok``.
    """
    lines_before = (
        F.col("lines_before") if "lines_before" in snapshot_files_df.columns else 0
    )
    lines_df = (
        snapshot_files_df.selectExpr(
            "*",
            r"posexplode(split(replace(csv_text, '\r\n', '\n'), '\n')) AS (line_index, line)",
        )
        .withColumn("line_no", F.col("line_index") + 1 + lines_before)
        .filter(
            f"line != '' AND NOT (line_no = 1 AND line = '{','.join(RESOLVED_FIELDS)}')"
        )
        .drop("csv_text")
    )
    lines_df = compute_once(lines_df, fields=split_fields(F.col("line")))
    lines_df = lines_df.withColumn(
        "is_whole", F.expr(f"size(fields) <=> {len(CANONICAL_COLUMNS)}")
    )
    lines_df = compute_once(
        lines_df,
        air_date=F.when(F.col("is_whole"), parse_iso_date(F.expr("fields[0]"))),
    )
    return lines_df.selectExpr(
        "file_path",
        "line_no",
        "desk",
        "grp",
        "snapshot_date",
        "CASE WHEN NOT is_whole THEN 'bad_fields' WHEN air_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status",
        "line",
        "air_date",
        *(
            f"nvl2(air_date, nullif(fields[{i}], ''), NULL) AS {name}"
            for i, name in enumerate(CANONICAL_COLUMNS)
            if i
        ),
    )


def parse_archived_broadcasts(files_df: DataFrame) -> DataFrame:
    """Return the valid archive rows, with names as they were recorded at the time."""
    return (
        parse_lines(filter_snapshot_files(files_df))
        .filter("status = 'ok'")
        .drop("status", "line")
    )


def _record_ignored_files(store: Store, files_df: DataFrame) -> int:
    table = store[IGNORED_FILES]
    table.replace(table.read().union(ignored_files(files_df)).distinct())
    return table.read().count()


def import_archive(store: Store, files_df: DataFrame) -> None:
    """Incrementally import new files, writing valid rows and malformed lines to separate tables.

    A date and group whose files have no valid rows gets an empty partition; one with no files gets no partition.
    """
    snapshot_files_df = filter_snapshot_files(files_df)
    new_files_df = snapshot_files_df.join(
        store[IMPORTED_FILES].read().select("file_path"), "file_path", "left_anti"
    )
    ignored_count, partition_rows, lines_df = run_concurrently(
        store.spark,
        lambda: _record_ignored_files(store, files_df),
        new_files_df.select("snapshot_date", "grp").distinct().collect,
        lambda: materialize(
            parse_lines(new_files_df).withColumn(
                "line", F.expr("IF(status = 'ok', NULL, line)")
            )
        ),
    )
    if ignored_count:
        log.warning(
            "Ignored %d files that aren't named like snapshots; see the table %s",
            ignored_count,
            IGNORED_FILES.name,
        )
    partitions = [tuple(row) for row in partition_rows]
    imported_files_df = store[IMPORTED_FILES].read(partitions).select("file_path")

    def append_rows(spec: TableSpec, df: DataFrame) -> None:
        # Drop rows whose file isn't recorded as imported: they are left over from an interrupted run.
        committed_df = (
            store[spec]
            .read(partitions)
            .join(imported_files_df, "file_path", "left_semi")
        )
        store[spec].replace(
            committed_df.unionByName(df.select(*committed_df.columns)), partitions
        )

    run_concurrently(
        store.spark,
        lambda: append_rows(ARCHIVED_ROWS, lines_df.filter("status = 'ok'")),
        lambda: append_rows(DAMAGED_LINES, lines_df.filter("status != 'ok'")),
    )
    append_rows(
        IMPORTED_FILES,
        new_files_df.select("file_path", "grp", "snapshot_date").distinct(),
    )


def import_snapshot_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the archived snapshot files and return every stored line, valid or malformed."""
    store = Store(spark, output_dir)
    import_archive(store, InputTables(spark, data_dir).spread("snapshot_files"))
    valid_df = store[ARCHIVED_ROWS].read().withColumn("status", F.lit("ok"))
    lines_df = valid_df.unionByName(
        store[DAMAGED_LINES].read(), allowMissingColumns=True
    )
    return lines_df.select(
        "file_path", "line_no", "grp", "snapshot_date", "status", *CANONICAL_COLUMNS
    )
