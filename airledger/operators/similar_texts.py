"""Exact similarity join for texts within an edit distance of two, without comparing all pairs.

Each text gets signatures such that any two texts within the distance share at least one. The edit distance is only
computed for these candidate pairs. A hash collision can add a comparison but never change the result.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import deal_out, join_on, tiled_join
from airledger.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Two edits affect at most two segments of a text. More segments make signatures more selective, but more numerous.
_NUM_SEGMENTS = 6


def find_similar_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each left ``text`` with similar right texts (``near_text``) in its ``scope``, adding their ``distance``."""
    combined = left.selectExpr("scope", "text", "true AS is_left").union(
        right.selectExpr("scope", "text", "false")
    )
    texts = materialize(
        deal_out(
            combined.distinct().selectExpr("*", "xxhash64(scope, text) AS id"), "id"
        )
    )
    left = texts.filter("is_left")
    right = texts.filter("NOT is_left")
    pairs = tiled_join(
        _build_signatures(left, MAX_EDIT_DISTANCE),
        _build_signatures(right, 0).toDF("near_id", "signature"),
        ["signature"],
    )
    return (
        join_on(pairs.select("id", "near_id").distinct(), left, ["id"])
        .join(
            right.selectExpr("id AS near_id", "scope", "text AS near_text"),
            ["near_id", "scope"],
        )
        .select(
            "scope",
            "text",
            "near_text",
            F.levenshtein("text", "near_text", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _build_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash each text with each pair of segments removed, so long texts get as many signatures as short ones.

    A nonzero ``max_edits`` yields the signatures of any text that can be turned into this one by up to that many
    edits within the two removed segments. The edits may change the length of either segment.
    """
    delta_range = range(-max_edits, max_edits + 1)
    length_deltas = [
        f"struct({a}, {b})"
        for a, b in product(delta_range, delta_range)
        if abs(a) + abs(b) <= max_edits
    ]
    segment_pairs = [
        f"struct({i}, {j})" for i, j in combinations(range(_NUM_SEGMENTS), 2)
    ]

    def build_substr_expr(start_segment: str, stop_segment: str, offset: str) -> str:
        start, end = (
            f"size * ({segment}) DIV {_NUM_SEGMENTS}"
            for segment in (start_segment, stop_segment)
        )
        return f"substr(text, {start} + {offset} + 1, {end} - {start})"

    substrings = (
        build_substr_expr("0", "i", "0"),
        build_substr_expr("i + 1", "j", "a"),
        build_substr_expr("j + 1", str(_NUM_SEGMENTS), "a + b"),
    )
    return (
        texts.selectExpr("*", f"inline(array({', '.join(length_deltas)})) AS (a, b)")
        .selectExpr("*", "length(text) - a - b AS size")
        .filter("size >= 0")
        .selectExpr("*", f"inline(array({', '.join(segment_pairs)})) AS (i, j)")
        .selectExpr(
            "id", f"xxhash64(scope, size, i, j, {', '.join(substrings)}) AS signature"
        )
    )
