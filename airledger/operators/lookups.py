"""Parsing and joining of stored fixture search responses.

A response is a JSON object whose ``event`` list holds fixtures with an ``idEvent`` and a ``strPostponed`` flag.
A malformed response never fails a job; it becomes a row with an error code:

- ``J``: the body isn't valid JSON.
- ``K``: a required key is missing.
- ``T``: a value is null or of the wrong type. This includes ``{"event": null}``, which means "not found".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.keys import lookup_key
from airledger.operators.bloom import apply_bloom_filter
from airledger.operators.dedup import keep_last
from airledger.operators.joins import join_on
from airledger.session import DUPLICATE_JSON_KEYS_CONF

NOT_FOUND = "T"
MISSING_KEY = "K"
BAD_JSON = "J"

# Spark parses an integer that overflows bigint as a decimal or double, which loses precision and looks like "1.0",
# so these values are quoted first. Each match resumes where the previous one ended and consumes whole string
# literals, so it never starts inside one.
_LONG_INTEGER_PATTERN = r"-?[1-9]\d{18,}+(?=\s*+[,}])"
_NEXT_LONG_INTEGER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_LONG_INTEGER_PATTERN}))*+:\s*+)({_LONG_INTEGER_PATTERN})'
_BODY_WITH_QUOTED_LONGS = f"""IF(body RLIKE '[0-9]{{19}}', regexp_replace(body, r'{_NEXT_LONG_INTEGER_PATTERN}', '$1"$2"'), body)"""

# Spark's parser stops after the first JSON value. Wrapping the body in an array that ends with its checksum
# verifies that there is no trailing content.
_WRAPPED_JSON = (
    f"try_parse_json(concat('[', {_BODY_WITH_QUOTED_LONGS}, ',', xxhash64(body), ']'))"
)
_DOCUMENT = "IF(try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64(body), variant_get(wrapped, '$[0]'), NULL)"

# Non-object entries and missing keys become SQL NULL, whereas a JSON null stays a variant.
_ENTRIES = "try_variant_get(document, '$.event', 'array<struct<idEvent: variant, strPostponed: variant>>')"
_IS_POSTPONED = "try_cast(entry.strPostponed AS string) = 'yes'"
_HAS_ID = "schema_of_variant(entry.idEvent) IN ('STRING', 'BIGINT')"

_ERROR_CODES = f"""
    CASE
        WHEN entries IS NOT NULL THEN transform(entries, entry -> CASE
            WHEN entry IS NULL THEN '{NOT_FOUND}'
            WHEN entry.strPostponed IS NULL THEN '{MISSING_KEY}'
            WHEN {_HAS_ID} OR {_IS_POSTPONED} THEN NULL
            WHEN entry.idEvent IS NULL THEN '{MISSING_KEY}'
            ELSE '{NOT_FOUND}'
        END)
        WHEN document IS NULL THEN array('{BAD_JSON}')
        WHEN variant_get(document, '$.event') IS NULL AND schema_of_variant(document) LIKE 'OBJECT%'
            THEN array('{MISSING_KEY}')
        ELSE array('{NOT_FOUND}')
    END
"""

_UP_TO_FIRST_ERROR = "slice(codes, 1, coalesce(int(array_position(codes, get(array_compact(codes), 0))), size(codes)))"

_STATUS = f"""
    CASE WHEN error_code IS NOT NULL THEN 'error' WHEN entry IS NULL THEN 'empty'
         WHEN {_IS_POSTPONED} THEN 'postponed' ELSE 'live' END
"""


def parse_responses(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse each ``body`` into one row per entry, adding ``pos``, ``status``, ``fixture_id`` and ``error_code``.

    ``status`` is ``live``, ``postponed`` (a flag of exactly ``yes``) or ``error``. Entries after a response's first
    invalid entry are dropped; an invalid body yields one row with a null ``pos``. An empty list yields no rows, or
    one row with status ``empty`` if ``keep_empty`` is set.

    Duplicate JSON keys can only be allowed per session, not per expression. ``build_session`` enables the
    setting, and this function also enables it if it is unset.
    """
    if responses.sparkSession.conf.get(DUPLICATE_JSON_KEYS_CONF, None) is None:
        responses.sparkSession.conf.set(DUPLICATE_JSON_KEYS_CONF, "true")
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    return (
        responses.selectExpr("*", f"{_WRAPPED_JSON} AS wrapped")
        .selectExpr("*", f"{_DOCUMENT} AS document")
        .selectExpr("*", f"{_ENTRIES} AS entries")
        .selectExpr("*", f"{_ERROR_CODES} AS codes")
        .selectExpr("*", f"{explode_func}({_UP_TO_FIRST_ERROR}) AS (place, error_code)")
        .selectExpr("*", "entries[place] AS entry")
        .selectExpr(
            *responses.columns,
            "nvl2(entries, place, NULL) AS pos",
            f"{_STATUS} AS status",
            f"IF(error_code IS NULL AND {_HAS_ID}, CAST(entry.idEvent AS string), NULL) AS fixture_id",
            "error_code",
        )
    )


def mark_current(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for rows from the latest response for their lookup key."""
    latest = responses.groupBy("lookup_key").agg(
        F.expr("max(struct(fetched_at, response_id)) AS latest")
    )
    joined = join_on(parsed, latest, ["lookup_key"])
    return joined.withColumn(
        "is_current", F.expr("response_id = latest.response_id")
    ).drop("latest")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each lookup key, breaking ties by highest ``response_id``."""
    return keep_last(responses, ["lookup_key"], ["fetched_at", "response_id"])


def parse_latest_responses(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse the latest response for each lookup key, skipping superseded responses."""
    parsed = parse_responses(get_latest_responses(responses), keep_empty)
    return parsed.select("lookup_key", "pos", "status", "fixture_id", "error_code")


def get_live_fixtures(responses: DataFrame) -> DataFrame:
    """Return the non-postponed fixtures from the latest response for each lookup key."""
    return (
        parse_latest_responses(responses)
        .filter("status = 'live'")
        .select("lookup_key", "pos", "fixture_id")
    )


def get_found_keys(responses: DataFrame) -> DataFrame:
    """Return the lookup keys whose latest response has a live or postponed fixture, with ``found`` set to true."""
    keys = (
        parse_latest_responses(responses)
        .filter("status != 'error'")
        .select("lookup_key")
        .distinct()
    )
    return keys.withColumn("found", F.lit(True))


def look_up(fixtures: DataFrame, answers: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``lookup_key`` to each row and join ``answers`` on it. A fixture on many channels is a hot key."""
    return join_on(
        fixtures.withColumn("lookup_key", lookup_key()), answers, ["lookup_key"], how
    )


def look_up_outcomes(fixtures: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each row to every entry of its latest response. A key with no response is treated as not found.

    A single day needs only a small fraction of the stored keys, so ``fixtures`` is read twice: a Bloom filter of
    its keys drops unrelated responses at scan time, before their bodies are shuffled or parsed.
    """
    filtered_responses = apply_bloom_filter(
        responses, fixtures.select(lookup_key().alias("lookup_key"))
    )
    outcomes = look_up(
        fixtures, parse_latest_responses(filtered_responses, keep_empty=True), "left"
    )
    return outcomes.filter("status IS DISTINCT FROM 'empty'").withColumns(
        {
            "status": F.expr("coalesce(status, 'error')"),
            "error_code": F.expr(f"nvl2(status, error_code, '{NOT_FOUND}')"),
        }
    )
