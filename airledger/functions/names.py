"""Listing text helpers: team splitting, competition prefixes, sport matching and name normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators the guide uses between the home and away teams. " v " and " vs " are not separators.
SEPARATOR = " - "
ALTERNATIVE_SEPARATOR = " vs. "

# A group whose name contains this word matches every sport that also contains it.
SHARED_SPORT = "Football"


def normalize_separator(teams: Column) -> Column:
    return F.replace(teams, F.lit(ALTERNATIVE_SEPARATOR), F.lit(SEPARATOR))


def split_teams(teams: Column) -> tuple[Column, Column]:
    """Split on the first separator into untrimmed home and away teams. Without a separator, the away team is null."""
    home = F.substring_index(teams, SEPARATOR, 1)
    return home, F.when(
        home != teams, F.substr(teams, F.length(home) + (len(SEPARATOR) + 1))
    )


def sides(teams: Column) -> dict[str, Column]:
    """Return a listing's ``home_name`` and ``away_name`` columns, accepting either separator."""
    home, away = split_teams(normalize_separator(teams))
    return {"home_name": home, "away_name": away}


def has_team_separator(teams: Column) -> Column:
    return teams.contains(SEPARATOR) | teams.contains(ALTERNATIVE_SEPARATOR)


def split_comp_prefix(title: Column, trim: bool = False) -> tuple[Column, Column]:
    """``Cup: Final: A - B`` as competition and teams: before the first colon and after the last.

    The space after the colon stays unless ``trim`` is set, so by default such a home team misses its alias.
    """
    comp = F.substring_index(title, ":", 1)
    teams = F.substring_index(title, ":", -1)
    return (F.trim(comp), F.trim(teams)) if trim else (comp, teams)


def accepts_sport(grp: Column, sport: Column) -> Column:
    """Check whether the sport contains the group's name, or both contain ``SHARED_SPORT``."""
    return sport.contains(
        F.when(grp.contains(SHARED_SPORT), SHARED_SPORT).otherwise(grp)
    )


def fold_name(name: Column) -> Column:
    """Normalize a name by stripping accents, lowercasing, and collapsing and trimming whitespace."""

    # Spark has no built-in Unicode normalization.
    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    unaccented_name = F.regexp_replace(decompose(name), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented_name), r"\s+", " "))
