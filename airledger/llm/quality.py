"""Rule-based quality filtering: compute text metrics once, store failed rules as bit flags, and apply policies later.

A policy is a bitmask over those flags. Changing the policy or running rule ablations reads only the metrics table,
without rescanning the text. Everything uses built-in Spark functions, and computing the metrics needs no shuffle.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import WORD_PATTERN, append_fields, text_or_empty

NGRAM_SIZE = 5

# Failure condition per rule. The order sets the bit positions in stored metrics tables, so only append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "few_letters": "100 * n_non_letters > 60 * word_chars",
    "shouting": "100 * n_capitals > 60 * (word_chars - n_non_letters)",
    "tiny_vocabulary": "n_distinct_words * n_distinct_words < 3 * n_words",
    "garbled": "100 * n_garbled > 5 * word_chars",
    "short": "n_words < 50",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


class Policy(NamedTuple):
    """The rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def failures(self) -> Column:
        return F.col("failed_rules").bitwiseAND(self.mask)


BASE = Policy("v1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "v2",
    (
        *BASE.rules,
        *(
            "many_symbols",
            "repeated_lines",
            "odd_word_length",
            "few_letters",
            "shouting",
            "tiny_vocabulary",
            "garbled",
        ),
    ),
)
STRICT = Policy("v3", (*STANDARD.rules, "short", "mostly_bullets", "trailing_off"))
POLICIES = (BASE, STANDARD, STRICT)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics for the full ``text`` and a ``failed_rules`` bitmask with one bit per entry in ``RULES``.

    Null, empty or blank text scores 0 on every metric and so fails ``too_few_words``. Rows are processed
    independently: other columns pass through, duplicates are preserved, and empty input gives empty output.
    """
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = _let(
        words,
        lambda words: _let(
            lines, lambda lines: _build_metrics_struct(text, words, lines)
        ),
    )
    # The generator is an optimizer barrier. Without it, the metrics are recomputed for every reference in a filter.
    metrics_df = append_fields(docs, F.explode_outer(F.array(metrics)))
    bit_exprs = (
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return metrics_df.withColumn("failed_rules", F.expr(" | ".join(bit_exprs)))


def build_metrics_table(docs: DataFrame) -> DataFrame:
    """Build a narrow table for storage, with ``doc_id``, the quality metrics and ``failed_rules``."""
    return with_quality_metrics(docs.select("doc_id", "text")).drop("text")


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag indicating whether each document passes, along with the ``policy`` version."""
    return metrics_df.withColumns(
        {"kept": policy.failures() == 0, "policy": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the input rows that pass the policy, unchanged."""
    metrics_df = with_quality_metrics(docs.select(F.struct("*").alias("row"), "text"))
    return apply_policy(metrics_df, policy).filter("kept").select("row.*")


def compute_ablations(
    metrics_df: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each ``rule`` in each ``policy``: off if it is ``enforced``, otherwise on.

    ``failing`` counts documents that fail the rule, and ``kept`` those that pass the unmodified policy.
    ``kept_if_switched`` and ``words_if_switched`` count the documents and words that would pass after toggling.
    The metrics table is pre-aggregated to one row per bitmask.
    """
    mask_counts = metrics_df.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version),
            F.lit(rule),
            F.lit(policy.mask).cast("long"),
            F.lit(1 << bit).cast("long"),
        )
        for policy in policies
        for bit, rule in enumerate(RULES)
    ]
    return (
        mask_counts.select(
            "*", F.inline(F.array(*ablations)).alias("policy", "rule", "mask", "bit")
        )
        .groupBy("policy", "rule", F.expr("mask & bit != 0").alias("enforced"))
        .agg(
            F.expr("sum(IF(failed_rules & bit != 0, docs, 0)) AS failing"),
            F.expr("sum(IF(failed_rules & mask = 0, docs, 0)) AS kept"),
            F.expr(
                "sum(IF(failed_rules & (mask ^ bit) = 0, docs, 0)) AS kept_if_switched"
            ),
            F.expr(
                "sum(IF(failed_rules & (mask ^ bit) = 0, words, 0)) AS words_if_switched"
            ),
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. An expression used inside a lambda is otherwise evaluated for every element."""
    return F.transform(F.array(value), body)[0]


def _build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(
            F.filter(lines, lambda line: predicate(F.btrim(line, F.lit(" \t\r"))))
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _let(_repeated_ngram_starts(words), _count_covered_words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_non_letters": count_chars(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_garbled": count_chars(r"[\x00-\x08\x0E-\x1F\uFFFD]"),
        "n_bullet_lines": count_lines(
            lambda line: F.substring(line, 1, 1).isin("-", "*", "•")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the items and keep those whose key occurs more than once."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return _let(F.sort_array(items), keep_adjacent_duplicates)


def _repeated_ngram_starts(words: Column) -> Column:
    """Return the sorted start positions of n-grams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a long, with its hash
    in the high bits and its start in the low bits. Only n-grams with a duplicate hash are then compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(NGRAM_SIZE)]

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (NGRAM_SIZE - 1), F.lit(0))
    )
    packed_keys = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start,
    )
    candidates = _find_duplicates(packed_keys, lambda key: F.shiftright(key, 32))
    starts = F.transform(candidates, lambda key: key.bitwiseAND(2**32 - 1).cast("int"))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return F.sort_array(_find_duplicates(ngrams, lambda ngram: ngram["text"])["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(NGRAM_SIZE)),
    )
    return F.aggregate(increments, F.lit(0), lambda total, count: total + count)
