"""Map the guide's names to canonical names.

Aliases are intentionally many-to-many: every target of a name is a candidate, and the fixture search later
determines which are valid. Names match exactly, without trimming or normalization, and nulls never match.

The alias tables grow with the listings, so no join here forces a broadcast. Spark broadcasts a table while
it is under the threshold; above it both sides are shuffled, and adaptive execution splits skewed partitions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.names import accepts_sport, sides
from airledger.operators.joins import join_on
from airledger.operators.projection import compute_once

ALIAS_KINDS = ("channel", "comp", "team")

# Optional alias table columns giving the snapshot dates on which a row applies: start inclusive, end
# exclusive. A null bound is open-ended.
VALIDITY_COLUMNS = ("valid_from", "valid_until")


@dataclass(frozen=True)
class Aliases:
    """The three alias tables, each with ``source_name`` and ``target_name``; all but channels have ``grp``."""

    channels: DataFrame
    comps: DataFrame
    teams: DataFrame

    @classmethod
    def from_rows(cls, df: DataFrame) -> "Aliases":
        """Split a combined alias table by its ``kind`` column."""
        columns = [
            "grp",
            "source_name",
            "target_name",
            *(name for name in VALIDITY_COLUMNS if name in df.columns),
        ]
        channels, comps, teams = (
            df.filter(F.col("kind") == kind).select(*columns) for kind in ALIAS_KINDS
        )
        return cls(channels.drop("grp"), comps, teams)

    def rows(self) -> DataFrame:
        """Union the tables into ``kind``, ``grp`` (null for channels), ``source_name`` and ``target_name``."""
        name_cols = ("source_name", "target_name")
        return (
            self.channels.selectExpr(
                "'channel' AS kind", "CAST(NULL AS string) AS grp", *name_cols
            )
            .union(self.comps.selectExpr("'comp'", "grp", *name_cols))
            .union(self.teams.selectExpr("'team'", "grp", *name_cols))
        )

    def map(self, func: Callable[[DataFrame], DataFrame]) -> "Aliases":
        return Aliases(func(self.channels), func(self.comps), func(self.teams))

    def for_groups(self, groups: Iterable[str]) -> "Aliases":
        group_filter = F.col("grp").isin(list(groups))
        return Aliases(
            self.channels,
            self.comps.filter(group_filter),
            self.teams.filter(group_filter),
        )


def get_valid_aliases(alias_table: DataFrame) -> DataFrame:
    """Return aliases with non-null source and target names, deduplicated to avoid join fan-out."""
    return alias_table.filter(
        "source_name IS NOT NULL AND target_name IS NOT NULL"
    ).distinct()


def translate(
    df: DataFrame,
    alias_table: DataFrame,
    source_col: str,
    into: str,
    how: str = "inner",
) -> DataFrame:
    """Return one row per alias matching ``source_col``, with the alias's target in the column ``into``.

    Aliases that have a group apply only to rows of that group. ``how="left"`` keeps rows with unmatched names,
    and ``how="full"`` also adds a row for each unused alias.
    """
    group_condition = (
        F.expr("grp = alias_grp") if "grp" in alias_table.columns else F.lit(True)
    )
    joined = _join_aliases(df, alias_table, source_col, group_condition, how)
    return joined.withColumn(into, F.col("target_name")).drop(
        "alias_grp", "target_name"
    )


def route_to_groups(listings: DataFrame, comp_aliases: DataFrame) -> DataFrame:
    """Return each listing once per group tracking its sport and competition, with ``grp`` and home and away names."""
    return route_to_targets(listings, comp_aliases.drop("target_name"))


def route_to_targets(listings: DataFrame, comp_aliases: DataFrame) -> DataFrame:
    """Like ``route_to_groups``, but return a row per competition ``target_name`` to avoid a second join."""
    routed = _join_aliases(
        listings, comp_aliases.distinct(), "comp", _tracks_sport(), "inner"
    )
    return compute_once(
        routed.withColumnRenamed("alias_grp", "grp"), **sides(F.col("teams"))
    )


def find_untracked_listings(listings: DataFrame, comp_aliases: DataFrame) -> DataFrame:
    """Return the listings that ``route_to_groups`` does not assign to any group."""
    competitions = listings.select("sport", "comp").distinct()
    tracked = comp_aliases.drop("target_name").distinct()
    untracked = _join_aliases(
        competitions, tracked, "comp", _tracks_sport(), "left_anti"
    )
    return join_on(listings, untracked, competitions.columns, "left_semi")


def _tracks_sport() -> Column:
    return accepts_sport(F.col("alias_grp"), F.col("sport"))


def _join_aliases(
    df: DataFrame, alias_table: DataFrame, source_col: str, predicate: Column, how: str
) -> DataFrame:
    condition = F.expr(f"{source_col} = source_name") & predicate
    if "valid_from" in alias_table.columns:
        condition &= F.expr(
            "(valid_from IS NULL OR valid_from <= snapshot_date)"
            " AND (valid_until IS NULL OR snapshot_date < valid_until)"
        )
    return df.join(
        alias_table.withColumnRenamed("grp", "alias_grp"), condition, how
    ).drop("source_name", *VALIDITY_COLUMNS)
