"""Fuzzy-match unknown team names to canonical teams with a model trained on the existing aliases.

A known spelling is a candidate if the name matches its most distinctive word or its full text within one typo.
A logistic regression scores the candidates. It is trained by matching each known spelling with its own alias held
out, and again with one character deleted, since the alias tables contain few of the typos found in the guide.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.names import fold_name
from airledger.models.scoring import fit_logistic_score, compute_true_rate
from airledger.operators.aliases import get_valid_aliases
from airledger.operators.dedup import keep_first
from airledger.operators.joins import deal_out, join_on, tiled_join
from airledger.operators.ranking import with_row_number
from airledger.reports.teams import find_all_unmatched_names
from airledger.session import run_concurrently
from airledger.sources.inputs import InputTables, get_latest_snapshot_date, spread
from airledger.sources.scratch import materialize

log = logging.getLogger(__name__)

# Minimum scores for returning a match and for drafting an alias edit, respectively.
MIN_SCORE = 0.2
MIN_EDIT_SCORE = 0.5


def _edit_similarity(a: str, b: str) -> str:
    return f"1 - levenshtein({a}, {b}) / greatest(length({a}), length({b}), 1)"


def _matched_word_ratio(words: str, other_words: str) -> str:
    is_similar = (
        "startswith(w, o) OR startswith(o, w) OR levenshtein(w, o) * 3 <= length(w)"
    )
    return f"size(filter({words}, w -> exists({other_words}, o -> {is_similar}))) / greatest(size({words}), 1)"


_FEATURES = {
    "text_likeness": _edit_similarity(
        "concat_ws('', words)", "concat_ws('', spelling_words)"
    ),
    "sorted_likeness": _edit_similarity(
        "concat_ws('', sort_array(words))", "concat_ws('', sort_array(target_words))"
    ),
    "anchor_likeness": f"array_max(transform(words, w -> {_edit_similarity('w', 'anchor')}))",
    "name_matched": _matched_word_ratio(
        "words", "array_union(spelling_words, target_words)"
    ),
    "target_matched": _matched_word_ratio("target_words", "words"),
}


def _normalize_name(name_col: str) -> Column:
    """Normalize a name to space-separated words. A string is smaller to shuffle than an array."""
    return F.concat_ws(
        " ",
        F.regexp_extract_all(fold_name(F.col(name_col)), F.lit(r"[\p{L}\p{N}]+"), 0),
    )


def _words(text_col: str) -> str:
    return f"array_remove(split({text_col}, ' '), '')"


def _extract_terms(df: DataFrame, id_col: str, terms_expr: str) -> DataFrame:
    terms = df.selectExpr(
        id_col, "grp", f"explode(array_distinct({terms_expr})) AS term"
    )
    return terms.withColumn("term_id", F.xxhash64("grp", "term"))


def _find_similar_terms(query_terms: DataFrame, index_terms: DataFrame) -> DataFrame:
    """Pair each query ``term_id`` with the ``near_id`` of every index term that shares a deletion signature.

    A term's signatures are the term itself and its single-character deletions, so terms one typo apart share one.
    Terms are deduplicated first, which bounds a signature's terms by its possible single-character insertions.
    """
    cols = ["grp", "term", "term_id"]
    tagged = query_terms.select(*cols, F.lit(True).alias("asks")).union(
        index_terms.select(*cols, F.lit(False))
    )
    terms = tagged.groupBy(*cols).agg(
        F.expr("bool_or(asks) AS is_asked"), F.expr("bool_or(NOT asks) AS is_offered")
    )
    variants = "transform(sequence(0, length(term)), i -> xxhash64(grp, concat(left(term, i), substr(term, i + 2))))"
    signatures = terms.selectExpr(
        "term_id",
        "is_asked",
        "is_offered",
        f"explode(array_distinct({variants})) AS signature",
    )
    return (
        deal_out(signatures, "signature")
        .groupBy("signature")
        .agg(
            *(
                F.expr(f"collect_list(IF(is_{side}, term_id, NULL)) AS {side}")
                for side in ("asked", "offered")
            )
        )
        .withColumn("term_id", F.explode("asked"))
        .withColumn("near_id", F.explode("offered"))
        .filter("term_id != near_id OR term_id = signature")
        .select("term_id", "near_id")
        .distinct()
    )


def _spellings(aliases: DataFrame) -> DataFrame:
    """Return each team's canonical name and aliases, tagging each alias with the query id it is held out from."""
    canonical = aliases.selectExpr(
        "grp", "string(NULL) AS source_name", "target_name"
    ).distinct()
    spellings = aliases.unionByName(canonical).withColumn(
        "spelling", F.coalesce("source_name", "target_name")
    )
    return spellings.select(
        F.xxhash64("grp", "source_name", "target_name").alias("spelling_id"),
        F.expr(
            "nvl2(source_name, xxhash64(grp, source_name, 'hidden'), NULL) AS hidden_from"
        ),
        "grp",
        "target_name",
        _normalize_name("spelling").alias("spelling_text"),
        _normalize_name("target_name").alias("target_text"),
    )


def _select_anchor_words(spellings: DataFrame) -> DataFrame:
    """Select each non-empty spelling's ``anchor``: the word used by the fewest teams in its group."""
    words = spellings.selectExpr(
        "spelling_id",
        "grp",
        "target_name",
        f"explode({_words('spelling_text')}) AS anchor",
    )
    counts = words.groupBy("grp", "anchor").agg(
        F.count_distinct("target_name").alias("teams")
    )
    ranked = join_on(words.drop("target_name"), counts, ["grp", "anchor"]).withColumn(
        "brevity", -F.length("anchor")
    )
    return keep_first(ranked, ["spelling_id"], ["teams", "brevity", "anchor"]).drop(
        "teams", "brevity"
    )


def _build_match_queries(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build a query per name (``task`` is ``unknown``) and two training queries with ``answers`` per alias spelling."""
    typo_pos = "int(pmod(xxhash64(name), greatest(length(name), 1)))"
    variants = f"stack(2, 'hidden', name, 'mistyped', concat(left(name, {typo_pos}), substr(name, {typo_pos} + 2)))"
    known = aliases.groupBy("grp", F.col("source_name").alias("name")).agg(
        F.collect_list("target_name")
    )
    unknown = names.selectExpr(
        "grp", "name", "NULL AS answers", "'unknown' AS task", "name AS text"
    )
    queries = unknown.union(known.selectExpr("*", variants))
    return queries.withColumns(
        {"text": _normalize_name("text"), "id": F.xxhash64("grp", "name", "task")}
    )


def _build_candidate_features(queries: DataFrame, spellings: DataFrame) -> DataFrame:
    """Compute the ``label`` and features for each query and each team with a spelling that shares a signature.

    Candidate pairs carry only ids. Queries are joined last so that the aggregation can reuse that shuffle.
    """
    anchors = materialize(_select_anchor_words(spellings))
    non_empty_queries = spread(queries.filter("text != ''").select("id", "grp", "text"))
    query_terms = _extract_terms(
        non_empty_queries, "id", f"array_append({_words('text')}, replace(text, ' '))"
    )
    # The full text of a single-word spelling is already indexed as its anchor.
    phrases = spellings.filter(F.col("spelling_text").contains(" "))
    index_terms = _extract_terms(anchors, "spelling_id", "array(anchor)")
    index_terms = index_terms.union(
        _extract_terms(phrases, "spelling_id", "array(replace(spelling_text, ' '))")
    )
    postings = index_terms.selectExpr("spelling_id", "term_id AS near_id")
    lookup = materialize(
        join_on(
            postings, _find_similar_terms(query_terms, index_terms), ["near_id"]
        ).drop("near_id")
    )
    pairs = (
        tiled_join(query_terms.select("id", "term_id"), lookup, ["term_id"])
        .select("id", "spelling_id")
        .distinct()
    )
    return (
        pairs.join(spellings.drop("grp"), "spelling_id")
        .join(anchors.drop("grp"), "spelling_id")
        .filter("NOT id <=> hidden_from")
        .join(queries, "id")
        .withColumns(
            {
                f"{prefix}words": F.expr(_words(f"{prefix}text"))
                for prefix in ("", "spelling_", "target_")
            }
        )
        .groupBy(
            "id",
            "grp",
            "name",
            "task",
            "target_name",
            F.expr("array_contains(answers, target_name) AS label"),
        )
        .agg(
            *(
                F.expr(f"max({expr}) AS {feature}")
                for feature, expr in _FEATURES.items()
            )
        )
        .drop("id")
    )


def match_teams(names: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Return the group's best ``target_name`` and ``score`` per distinct ``grp`` and ``name``, or nulls if none."""
    aliases = get_valid_aliases(team_aliases)
    spellings, queries = run_concurrently(
        names.sparkSession,
        lambda: materialize(_spellings(aliases)),
        lambda: materialize(_build_match_queries(names, aliases)),
    )
    candidates = materialize(_build_candidate_features(queries, spellings))
    score = fit_logistic_score(candidates, list(_FEATURES), rising=True)
    matches = candidates.withColumn("score", score).filter(
        f"task = 'unknown' AND score >= {MIN_SCORE}"
    )
    # Teams that share a spelling can tie on score, so break ties by similarity to the canonical name.
    ranked = matches.withColumn("rank", F.expr("struct(-score, -sorted_likeness)"))
    best = keep_first(ranked, ["grp", "name"], ["rank", "target_name"]).select(
        "grp", "name", "target_name", "score"
    )
    return (
        queries.filter("task = 'unknown'")
        .select("grp", "name")
        .join(best, ["grp", "name"], "left")
    )


def agreement_with_edits(
    matches: DataFrame, team_aliases: DataFrame, edits: DataFrame
) -> tuple[float | None, int]:
    """Return the agreement rate and count for the names that ``edits`` map to an existing team in their group."""
    expected = (
        edits.filter("alias_kind = 'team' AND edit_op = 'add'")
        .select("grp", "source_name", "target_name")
        .distinct()
    )
    expected = expected.join(
        team_aliases.select("grp", "target_name").distinct(), ["grp", "target_name"]
    )
    labelled = matches.join(
        expected.withColumnsRenamed({"source_name": "name", "target_name": "chosen"}),
        ["grp", "name"],
    )
    return compute_true_rate(
        labelled.groupBy("grp", "name").agg(
            F.expr("bool_or(target_name <=> chosen) AS agrees")
        ),
        "agrees",
    )


def draft_alias_edits(
    unmatched: DataFrame, team_aliases: DataFrame, edits: DataFrame, edit_date: date
) -> DataFrame:
    """Convert high-confidence matches to alias edits dated ``edit_date``.

    Ids continue from ``edits`` in descending order of listing count. Names with a pending edit or a blank alias
    have already been reviewed and are skipped.
    """
    pending = (
        edits.filter("alias_kind = 'team'")
        .selectExpr("grp", "source_name AS name")
        .distinct()
    )
    unreviewed = materialize(
        unmatched.filter("NOT blank_alias").join(pending, ["grp", "name"], "left_anti")
    )
    confident_matches = match_teams(unreviewed, team_aliases).filter(
        F.col("score") >= MIN_EDIT_SCORE
    )
    last_id = edits.selectExpr("coalesce(max(edit_id), 0)").collect()[0][0]
    drafts = confident_matches.join(unreviewed, ["grp", "name"]).withColumn(
        "alias_kind", F.lit("team")
    )
    numbered = with_row_number(
        drafts,
        ["alias_kind"],
        [F.desc("listings"), "grp", "name"],
        "edit_id",
        last_id + 1,
    )
    return numbered.selectExpr(
        "edit_id",
        f"TIMESTAMP_NTZ'{edit_date}' AS edited_at",
        "alias_kind",
        "grp",
        "'add' AS edit_op",
        "name AS source_name",
        "target_name",
        "listings",
        "score",
    )


def learn_team_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a canonical team for every unmatched name. Pending alias edits are used only for evaluation."""
    inputs = InputTables(spark, data_dir)
    matches = materialize(
        match_teams(find_all_unmatched_names(inputs), inputs["team_aliases"])
    )
    metrics = agreement_with_edits(
        matches, inputs["team_aliases"], inputs["alias_edits"]
    )
    log.info("Team matcher: agreement %s with the edits on %d names", *metrics)
    return matches


def propose_alias_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft team aliases from high-confidence matches in the edit feed's format, to be reviewed and merged."""
    inputs = InputTables(spark, data_dir)
    edit_date = get_latest_snapshot_date(inputs["raw_listings"])
    return draft_alias_edits(
        find_all_unmatched_names(inputs),
        inputs["team_aliases"],
        inputs["alias_edits"],
        edit_date,
    )
