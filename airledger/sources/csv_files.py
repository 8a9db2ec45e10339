"""Read and write named CSV files. Each output is sorted and formatted in parallel, then committed as a single file."""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import WriteConflictError
from airledger.operators.joins import deal_out
from airledger.sources.files import FileSystem, TemporaryFolder, without_globs

# Spark's defaults trim values and escape quotes with a backslash; these options produce standard RFC 4180 files.
_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# If unset, charToEscapeQuoteEscaping defaults to NUL, which would then be dropped from quoted values.
_READ_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": True}

# Keeps each staged part file small enough to fit in memory while it is copied.
_RECORDS_PER_PART = 100_000

# Captures a part file's task number and its sequence number within that task.
_PART_FILE_PATTERN = r"part-(\d+)-[^/]*c(\d+)\.csv(?:\.gz)?$"

# Captures about 64 kB of complete lines, excluding the final newline, which the text writer adds back.
_LINES = r"(?s)(.{0,65536}[^\n]*+)\n"

# Holds replaced files until a retention job removes them. The underscore hides the folder from Spark.
REPLACED_FOLDER = "_replaced"

# Characters that are unsafe in paths or globs, and leading characters that hide a folder from Spark.
_UNSAFE_IN_FOLDER_NAME = re.compile(r"[\x00-\x1f%/:\\*?\[\]{}=]|\A[._]")


def write_csv_files(
    rows: DataFrame,
    root: str,
    file_key: Column,
    paths: Mapping[str, str],
    fields: Mapping[str, str],
    order: Sequence[Column | str] = (),
    replace: bool = False,
) -> None:
    """Write each row to ``root/paths[file_key]``, with ``fields`` mapping header names to columns.

    Each path is written atomically as a single file regardless of size, and contains only a header if it has no rows.
    Rows are sorted by ``order``, or by their fields by default. Overwriting an existing path requires ``replace``:
    once all new files are staged, the old file is moved to ``REPLACED_FOLDER``.
    """
    spark = rows.sparkSession
    fs = FileSystem(spark)
    existing_paths = {path for path in paths.values() if fs.exists(f"{root}/{path}")}
    if existing_paths and not replace:
        raise WriteConflictError(
            f"{root} already holds {', '.join(sorted(existing_paths))}"
        )

    staging = TemporaryFolder(spark, root, "_staging")
    # Compress part files that must be copied anyway, so that the uncompressed text is written only once.
    codec = "none" if fs.can_splice(staging.path) else "gzip"
    _stage_parts(
        rows.withColumn("file_key", file_key),
        f"{staging.path}/parts",
        list(paths),
        fields,
        order,
        codec,
    )
    folders = {
        path: f"file={int(hashlib.sha1(key.encode()).hexdigest()[:15], 16)}"
        for key, path in paths.items()
    }
    staged_paths = _join_parts(spark, staging.path, list(folders.values()))

    backup_folder = f"{root}/{REPLACED_FOLDER}/{uuid.uuid4().hex}"
    for path, folder in folders.items():
        if path in existing_paths:
            fs.move(f"{root}/{path}", f"{backup_folder}/{path}")
        fs.move(staged_paths[folder], f"{root}/{path}")
    staging.remove()


def _stage_parts(
    rows: DataFrame,
    folder: str,
    keys: list[str],
    fields: Mapping[str, str],
    order: Sequence[Column | str],
    codec: str,
) -> None:
    """Stage each output as numbered part files. The header row sorts first, so only the first part contains it."""
    headers_df = rows.sparkSession.createDataFrame(
        pa.table({"file_key": pa.array(keys, pa.string())})
    )
    rows = rows.withColumn("is_record", F.lit(True)).unionByName(
        headers_df, allowMissingColumns=True
    )
    # Keys can contain arbitrary text, so partition by a hash of the key.
    rows = rows.withColumn(
        "file", F.conv(F.substring(F.sha1("file_key"), 1, 15), 16, 10).cast("bigint")
    )
    output_columns = (
        F.when(F.col("is_record"), F.col(column).cast("string"))
        .otherwise(name)
        .alias(column)
        for name, column in fields.items()
    )
    sorted_df = rows.orderBy("file", "is_record", *(order or fields.values())).select(
        "file", *output_columns
    )
    writer = sorted_df.write.partitionBy("file").options(
        maxRecordsPerFile=_RECORDS_PER_PART, **_WRITE_OPTIONS
    )
    writer.csv(folder, compression=codec)


def _join_parts(
    spark: SparkSession, staging: str, folders: list[str]
) -> dict[str, str]:
    """Merge each folder's part files into a single file and return the merged paths by folder.

    HDFS concatenates the parts without copying data. Other file systems allow only one writer per file, so a job
    copies each folder in its own task, as blocks of already formatted text.
    """
    fs, merged_paths = FileSystem(spark), {}
    for folder in folders:
        names = fs.names(f"{staging}/parts/{folder}")
        names.sort(
            key=lambda name: tuple(
                map(int, re.match(_PART_FILE_PATTERN, name).groups())
            )
        )
        part_paths = [f"{staging}/parts/{folder}/{name}" for name in names]
        merged_path = part_paths[0] if len(part_paths) == 1 else fs.splice(part_paths)
        if merged_path and not merged_path.endswith(".gz"):
            merged_paths[folder] = merged_path
    if unmerged_folders := [folder for folder in folders if folder not in merged_paths]:
        reader = spark.read.option("basePath", f"{staging}/parts")
        parts_df = reader.text(
            [without_globs(f"{staging}/parts/{folder}") for folder in unmerged_folders],
            wholetext=True,
        )
        part_numbers = (
            F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group).cast(
                "int"
            )
            for group in (1, 2)
        )
        blocks_df = parts_df.select(
            "file",
            F.array(*part_numbers).alias("part"),
            F.posexplode(F.regexp_extract_all("value", F.lit(_LINES))).alias(
                "block", "text"
            ),
        )
        sorted_df = deal_out(blocks_df, "file").sortWithinPartitions(
            "file", "part", "block"
        )
        sorted_df.select("file", "text").write.partitionBy("file").text(
            f"{staging}/joined"
        )
        for folder in unmerged_folders:
            (name,) = fs.names(f"{staging}/joined/{folder}")
            merged_paths[folder] = f"{staging}/joined/{folder}/{name}"
    return merged_paths


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    """Read CSV files as string columns plus the encoded ``file_url``. Headers must match the keys of ``fields``.

    Tolerates stray quotes in hand-edited files, at the cost of reading each file in a single task.
    """
    reader = spark.read.schema(", ".join(f"`{name}` string" for name in fields))
    df = reader.options(header=True, enforceSchema=False, **_READ_OPTIONS).csv(
        list(paths)
    )
    return df.selectExpr(
        *(f"`{name}` AS {column}" for name, column in fields.items()),
        "_metadata.file_path AS file_url",
    )


def encode_group_folder(grp: str) -> str:
    """Return the folder name for a group, percent-encoding only the characters that are unsafe in a path."""
    return _UNSAFE_IN_FOLDER_NAME.sub(lambda match: f"%{ord(match[0]):02X}", grp) or "%"


def decode_group_folder(folder: Column) -> Column:
    """Decode a folder name produced by ``encode_group_folder`` back to the group name."""
    return F.when(folder == "%", "").otherwise(percent_decode(folder))


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs. Text with invalid encoding is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
