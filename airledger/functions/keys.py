"""Fixture lookup keys and URL builders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.dates import parse_iso_date
from airledger.functions.expressions import let

GUIDE_URL = "https://guide.example/channels/"
SEARCH_URL = "https://fixtures.example/search?e="
EDIT_URL = "https://fixtures.example/edit?e="

# Placeholder used in the lookup key when a broadcast has no canonical competition.
NO_COMPETITION = "nan"


def lookup_key(
    comp: Column | str = "comp",
    air_date: Column | str = "air_date",
    home: Column | str = "home",
    away: Column | str = "away",
) -> Column:
    """Build the lookup key for the fixture search: ``<comp>_<YYYY-MM-DD>_<home>_vs_<away>``."""
    return F.concat_ws(
        "_", F.coalesce(comp, F.lit(NO_COMPETITION)), air_date, home, F.lit("vs"), away
    )


def parse_key_candidates(key: Column) -> Column:
    """Return every possible parse of a lookup key as a struct of ``comp``, ``air_date``, ``home`` and ``away``.

    A key can be ambiguous because a name may itself contain ``_vs_``.
    """

    def parse_tokens(tokens: Column) -> Column:
        def join_between(left_idx: Column, right_idx: Column) -> Column:
            return F.concat_ws(
                "_", F.slice(tokens, left_idx + 2, right_idx - left_idx - 1)
            )

        def build_candidate(date_idx: Column, vs_idx: Column) -> Column:
            team_cols = join_between(date_idx, vs_idx).alias("home"), join_between(
                vs_idx, F.size(tokens)
            ).alias("away")
            return F.struct(
                join_between(F.lit(-1), date_idx).alias("comp"),
                parse_iso_date(tokens[date_idx]).alias("air_date"),
                *team_cols
            )

        def build_candidates_for_date(date_idx: Column) -> Column:
            vs_indices = F.filter(
                indices,
                lambda i: i.between(date_idx + 2, F.size(tokens) - 2)
                & (tokens[i] == "vs"),
            )
            return F.transform(
                vs_indices, lambda vs_idx: build_candidate(date_idx, vs_idx)
            )

        indices = F.sequence(F.lit(0), F.size(tokens) - 1)
        date_indices = F.filter(
            indices, lambda i: (i > 0) & parse_iso_date(tokens[i]).isNotNull()
        )
        return F.flatten(F.transform(date_indices, build_candidates_for_date))

    return let(F.split(key, "_"), parse_tokens)


def legacy_key() -> Column:
    """Build the broadcast key used by the legacy rules. It has no delimiter, so different triples can collide."""
    return F.concat("channel", "home", "away")


def guide_url(channel: Column, base_url: str = GUIDE_URL) -> Column:
    return F.concat(F.lit(base_url), channel)


def search_url(key: Column, base_url: str = SEARCH_URL) -> Column:
    """Build the search URL, encoding the key so that an ``&`` in a name doesn't truncate it."""
    return F.concat(F.lit(base_url), F.url_encode(key))


def edit_url(fixture_id: Column, base_url: str = EDIT_URL) -> Column:
    return F.concat(F.lit(base_url), fixture_id)
