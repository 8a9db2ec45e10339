"""Identify unknown teams by their opponents: competition, date and one team usually determine the fixture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import DEFAULT_YEAR
from airledger.functions.keys import parse_key_candidates
from airledger.operators.aliases import (
    Aliases,
    route_to_groups,
    translate,
    get_valid_aliases,
)
from airledger.operators.joins import join_on
from airledger.operators.lookups import get_live_fixtures
from airledger.plans.resolve import get_dated_listings
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize

# Join keys. The listing key uses the guide's source names; the fixture key uses canonical names.
_LISTING_MATCH_KEY = ("grp", "comp", "air_date", "side", "opponent_name")
_FIXTURE_SIDE_KEY = ("competition", "air_date", "side", "opponent")


def find_partially_matched_listings(
    listings: DataFrame, aliases: Aliases, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return routed, dated listings where exactly one team has no alias.

    ``side`` and ``name`` describe the unmatched team; ``opponent_name`` is the matched team.
    """
    df = get_dated_listings(
        route_to_groups(listings, aliases.comps).filter("away_name IS NOT NULL"), year
    )
    for side in ("home", "away"):
        known_names = get_valid_aliases(aliases.teams).selectExpr(
            "grp", f"source_name AS {side}_name", f"true AS knows_{side}"
        )
        df = join_on(df, known_names.distinct(), ["grp", f"{side}_name"], "left")
    return df.filter("knows_home IS DISTINCT FROM knows_away").selectExpr(
        *("grp", "seq", "comp", "air_date"),
        "IF(knows_home, 'away', 'home') AS side",
        "IF(knows_home, away_name, home_name) AS name",
        "IF(knows_home, home_name, away_name) AS opponent_name",
    )


def explode_fixture_sides(lookup_results: DataFrame) -> DataFrame:
    """Unpivot fixtures into home and away rows, keeping the minimum ``team`` per fixture, ``side`` and ``opponent``."""
    return (
        lookup_results.select(
            "fixture_id", F.inline(parse_key_candidates(F.col("lookup_key")))
        )
        .selectExpr(
            *("comp AS competition", "air_date", "fixture_id"),
            "stack(2, 'home', home, away, 'away', away, home) AS (side, team, opponent)",
        )
        .filter("team != ''")
        .groupBy(*_FIXTURE_SIDE_KEY, "fixture_id")
        .agg(F.min("team").alias("team"))
    )


def match_by_opponent(
    listings: DataFrame, aliases: Aliases, responses: DataFrame
) -> DataFrame:
    """Add the count of matching live ``fixtures``, plus ``fixture_id`` and ``team`` when the match is unique.

    ``listings`` is the output of ``find_partially_matched_listings`` and is read twice. Parsing the lookup keys
    allows an equi-join. Match keys are deduplicated, so a fixture listed on many channels is looked up only once.
    """
    match_keys = translate(
        listings.select(*_LISTING_MATCH_KEY).distinct(),
        get_valid_aliases(aliases.comps),
        "comp",
        into="competition",
    )
    match_keys = translate(
        match_keys, get_valid_aliases(aliases.teams), "opponent_name", into="opponent"
    )
    fixture_matches = (
        join_on(
            match_keys,
            explode_fixture_sides(get_live_fixtures(responses)),
            _FIXTURE_SIDE_KEY,
        )
        .groupBy(*_LISTING_MATCH_KEY)
        .agg(
            F.count_distinct("fixture_id").alias("fixtures"),
            F.expr("min(struct(fixture_id, team)) AS least"),
        )
        .selectExpr(
            *_LISTING_MATCH_KEY, "fixtures", "IF(fixtures = 1, least, NULL) AS sole"
        )
    )
    return (
        join_on(listings, fixture_matches, _LISTING_MATCH_KEY, "left")
        .select(*listings.columns, "fixtures", "sole.*")
        .fillna({"fixtures": 0})
    )


def match_half_known_listings(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Match each listing with one unknown team to a fixture by competition, date and known opponent."""
    inputs = InputTables(spark, data_dir)
    partial_matches = materialize(
        find_partially_matched_listings(inputs.listings(), inputs.aliases(), year)
    )
    matched = match_by_opponent(
        partial_matches, inputs.aliases(), inputs["lookup_responses"]
    )
    return matched.select(
        "grp", "seq", "air_date", "side", "name", "fixtures", "fixture_id", "team"
    )
