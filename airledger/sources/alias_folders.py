"""Read and write alias lists in the folder layout used for manual editing.

    <root>/_config/channels.csv
    <root>/<group>/comps.csv
    <root>/<group>/teams.csv

Adding a folder with comps.csv and teams.csv defines a new group. Anything else in a group's folder is ignored.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.aliases import Aliases
from airledger.sources.csv_files import (
    decode_group_folder,
    encode_group_folder,
    percent_decode,
    read_csv_files,
    write_csv_files,
)
from airledger.sources.files import FileSystem
from airledger.sources.inputs import InputTables, collect_distinct_values
from airledger.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

NAME_COLUMNS = ("source_name", "target_name")
CHANNELS_FILE = "_config/channels.csv"
GROUP_FILES = {"comp": "comps.csv", "team": "teams.csv"}


def write_alias_folders(
    aliases: Aliases, root: str, header: tuple[str, str] = NAME_COLUMNS
) -> None:
    """Export the aliases, sorted by name. Fail rather than overwrite a file that may contain manual edits."""
    alias_df = aliases.rows().withColumn("list_name", F.concat_ws("/", "kind", "grp"))
    paths = {"channel": CHANNELS_FILE}
    for list_name in collect_distinct_values(
        alias_df.filter("kind != 'channel'"), "list_name"
    ):
        kind, grp = list_name.split("/", 1)
        paths[list_name] = f"{encode_group_folder(grp)}/{GROUP_FILES[kind]}"
    write_csv_files(
        alias_df,
        root,
        F.col("list_name"),
        paths,
        dict(zip(header, NAME_COLUMNS)),
        order=NAME_COLUMNS,
    )


def read_alias_folders(
    spark: SparkSession, root: str, header: tuple[str, str] = NAME_COLUMNS
) -> Aliases:
    """Load the aliases, deriving each group from its folder name. Empty cells become null; other text is unchanged.

    ``header`` names the files' two columns. Reading a file with a different header fails.
    """
    fs = FileSystem(spark)
    column_mapping = dict(zip(header, NAME_COLUMNS))
    folders = fs.names(root)

    def read_group_aliases(file_name: str) -> DataFrame:
        paths = [
            path
            for folder in folders
            if fs.exists(path := f"{root}/{folder}/{file_name}")
        ]
        folder = percent_decode(
            F.regexp_extract("file_url", rf".*/([^/]+)/{file_name}$", 1)
        )
        return read_csv_files(spark, paths, column_mapping).select(
            decode_group_folder(folder).alias("grp"), *NAME_COLUMNS
        )

    channels = read_csv_files(
        spark, [f"{root}/{CHANNELS_FILE}"], column_mapping
    ).select(*NAME_COLUMNS)
    return Aliases(
        channels,
        read_group_aliases(GROUP_FILES["comp"]),
        read_group_aliases(GROUP_FILES["team"]),
    )


def report_groups_without_teams(aliases: Aliases) -> list[str]:
    """Log and return the groups that have competitions but no teams, and so can never resolve a listing."""
    groups = collect_distinct_values(
        aliases.comps.select("grp")
        .distinct()
        .subtract(aliases.teams.select("grp").distinct()),
        "grp",
    )
    if groups:
        log.warning("Groups with competitions but no teams: %s", ", ".join(groups))
    return groups


def alias_folder_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the alias tables as editable folders, then read them back and return the rows."""
    root = output_dir or create_scratch_folder(spark)
    write_alias_folders(InputTables(spark, data_dir).aliases(), root)
    loaded_aliases = read_alias_folders(spark, root)
    report_groups_without_teams(loaded_aliases)
    return loaded_aliases.rows()
