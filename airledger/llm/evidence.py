"""Score texts against a table of n-gram likelihood ratios while minimizing shuffle.

The entries for the most frequent contexts are broadcast, along with a bitset of the remaining, rare contexts. Words
with no rare context are scored map-side. Only the few remaining words are joined to the table.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    PUNCTUATION_TRANSLATION,
    SMALL_SLICE_LENGTH,
    list_array,
    map_slices,
    offsets_to_segment_ids,
    split_words,
    struct_array,
)
from airledger.llm.frames import split_top_by_weight, text_or_empty
from airledger.llm.kneser_ney import sum_ratios, word_ngrams, with_word_ratios
from airledger.operators.joins import join_on
from airledger.sources.scratch import materialize

# Smoothing term added to each text's word count, so that one outlier word can't dominate a very short text's score.
PRIOR_WORDS = 50

# Each word's log-likelihood ratio is clipped to this magnitude.
MAX_EVIDENCE = 30

# Performance settings that don't affect scores. The bitset size is prime and takes 16 MiB.
_BROADCAST_ENTRIES = 4_000_000
_CONTEXT_BITS = 2**27 - 39


class BagsOfWords(NamedTuple):
    """A sparse document-term matrix: ``text`` indexes the texts, ``word`` the ``vocabulary``; ``times`` is the count."""

    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray
    times: np.ndarray


def build_bags_of_words(texts: pa.Array) -> BagsOfWords:
    words = split_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)
    pairs, counts = np.unique(
        offsets_to_segment_ids(words.edges) << 32 | words.codes, return_counts=True
    )
    return BagsOfWords(words.vocabulary, pairs >> 32, pairs & (2**32 - 1), counts)


def valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def text_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def with_log_likelihood_ratios(
    docs: DataFrame,
    name: str,
    ratios: DataFrame,
    order: int,
    rates: Sequence[float],
    fold: Column | int = 0,
) -> DataFrame:
    """Add an array column ``name`` with each ``text``'s toxic vs. non-toxic log-likelihood ratio per word, at each rate.

    ``fold`` selects the ratio column used to score a text, and must be the same for identical texts. Every occurrence
    of a word counts, so the score tracks the density of toxic words regardless of text length.
    """
    ratio_cols = [column for column in ratios.columns if column.startswith("ratio_")]
    common, rare = split_top_by_weight(ratios, "weight", _BROADCAST_ENTRIES)
    table = (
        common.select("entry", *ratio_cols).toArrow().sort_by("entry").combine_chunks()
    )
    lookup = docs.sparkSession.sparkContext.broadcast(
        (table, None if rare is None else _build_context_bitset(rare))
    )
    scored = docs.withColumn(
        name, _score_broadcast_words(lookup, order, rates, F.lit(fold))
    )
    sums = F.col(name)["sums"]

    key_col, rare_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "rest"))
    if rare is not None:
        rare_words = scored.select(
            text_hash().alias("key"), F.lit(fold).alias("fold"), f"{name}.others"
        )
        rare_words = materialize(
            rare_words.filter("size(others) > 0").dropDuplicates(["key"])
        )
        rare_words = rare_words.select("key", "fold", F.inline("others"))
        word_ratios = with_word_ratios(
            materialize(rare_words.select("word").distinct()), ratios, order
        )
        rare_sums = _sum_by_text(
            join_on(rare_words, word_ratios, ["word"]),
            F.array(*ratio_cols)[F.col("fold")],
            rates,
        )
        scored = join_on(
            scored.withColumn(key_col, text_hash()),
            materialize(rare_sums.toDF(key_col, rare_col)),
            [key_col],
            "left",
        )
        sums = F.coalesce(
            F.zip_with(
                sums, rare_col, lambda common_sum, rare_sum: common_sum + rare_sum
            ),
            sums,
        )
    normalized_scores = F.transform(
        sums, lambda total: total / (F.col(name)["length"] + PRIOR_WORDS)
    )
    return scored.withColumn(name, normalized_scores).drop(key_col, rare_col)


def _build_context_bitset(ratios: DataFrame) -> np.ndarray:
    bits = ratios.filter("entry < 0").selectExpr(f"~entry % {_CONTEXT_BITS} AS bit")
    bitmasks = (
        bits.groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(_CONTEXT_BITS // 64 + 1, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset


def _score_broadcast_words(
    lookup: Broadcast, order: int, rates: Sequence[float], fold: Column
) -> Column:
    """Score the words of each text that need only the broadcast table.

    Returns a struct of the text's word count (``length``), the partial score at each rate (``sums``) and the rare
    words that still need a join (``others``).
    """

    def score_batch(rows: pa.StructArray) -> pa.Array:
        (texts, folds), (table, bitset), size = rows.flatten(), lookup.value, len(rows)
        bags = build_bags_of_words(texts)
        ngrams, offsets = word_ngrams(bags.vocabulary, order)
        is_rare = np.zeros(len(bags.vocabulary), bool)
        if bitset is not None:
            bits = (ngrams >> 8) % _CONTEXT_BITS
            is_rare[
                offsets_to_segment_ids(offsets)[
                    bitset[bits >> 6] >> (bits & 63) & 1 == 1
                ]
            ] = True
        excess = (
            np.expm1(
                sum_ratios(ngrams, offsets, table).clip(-MAX_EVIDENCE, MAX_EVIDENCE)
            )
            * ~is_rare
        )
        indices = folds.to_numpy()[bags.text] * len(is_rare) + bags.word
        sums = [
            np.bincount(
                bags.text, bags.times * np.log1p(rate * excess).ravel()[indices], size
            )
            for rate in rates
        ]

        rare = np.flatnonzero(is_rare[bags.word])
        rare_words = struct_array(
            word=bags.vocabulary.take(bags.word[rare]).cast(pa.binary()),
            times=bags.times[rare],
        )
        return struct_array(
            length=np.bincount(bags.text, bags.times, size).astype(np.int64),
            sums=list_array(
                np.array(sums, float).T.ravel(), np.arange(size + 1) * len(rates)
            ),
            others=list_array(
                rare_words, np.searchsorted(bags.text[rare], np.arange(size + 1))
            ),
        )

    schema = "struct<length: bigint, sums: array<double>, others: array<struct<word: binary, times: bigint>>>"
    return map_slices(
        score_batch,
        schema,
        F.struct(valid_utf8_text().alias("text"), fold.alias("fold")),
        SMALL_SLICE_LENGTH,
    )


def _sum_by_text(words: DataFrame, ratio: Column, rates: Sequence[float]) -> DataFrame:
    """Sum the word scores for each ``key`` at each rate, weighting each word by its count in ``times``."""

    def sum_at_rate(rate: float) -> Column:
        return F.aggregate(
            "terms",
            F.lit(0.0),
            lambda acc, term: acc + term.times * F.log1p(rate * term.excess),
        )

    excess = F.expm1(
        F.least(F.greatest(ratio, F.lit(-MAX_EVIDENCE)), F.lit(MAX_EVIDENCE))
    )
    # Sort the terms so that the floating-point sum is deterministic regardless of row order.
    terms = F.sort_array(F.collect_list(F.struct(excess.alias("excess"), "times")))
    return (
        words.groupBy("key")
        .agg(terms.alias("terms"))
        .select("key", F.array(*map(sum_at_rate, rates)))
    )
