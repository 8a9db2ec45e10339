"""Two byte-level Kneser-Ney models of words, one per class, that back off to a shared lower-order model.

An n-gram packs up to ``ORDER`` bytes of a word into one integer. Words are left-padded with zeros and terminated by a
zero. Byte n-grams need no language-specific tokenizer, and they relate a rare or inflected word to its stem.

    P(byte | context, class) = max(count - D, 0) / total + backoff * P_shared(byte | shorter context)

Counts are per class, and ``backoff`` is the probability mass removed by discounting. ``P_shared`` is interpolated
Kneser-Ney on the pooled continuation counts of both classes. An n-gram that is rare in both classes therefore gets a
similar probability from each, and provides little evidence for either.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_sorted_indices,
    release_memory,
    sorted_distinct,
    text_bytes,
)

ORDER = 7

_SHARED_DISCOUNT = 0.75

# Target group sizes for n-gram estimation and word lookup. The number of groups scales with the input.
_GROUP_GRAMS = 1 << 17
_GROUP_BYTES = 1 << 20


class Smoothing(NamedTuple):
    """Class model ``order`` (4 to ``ORDER``) and ``discount``. With a discount over 1, singletons back off entirely."""

    order: int
    discount: float


class _NgramLevel(NamedTuple):
    """The sorted n-grams of one order of the shared model, and the probability of each one's last byte."""

    grams: np.ndarray
    probabilities: np.ndarray


def word_ngrams(words: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of each word, including its terminator, and the word offsets."""
    data, offsets = text_bytes(words)
    shifted = np.insert(data, offsets[1:], 0)
    grams = np.zeros((len(shifted), 8), np.uint8)
    grams[:, 0], in_word = shifted, np.ones(len(shifted), bool)
    for shift in range(1, order):
        shifted = np.roll(shifted, 1)
        in_word &= shifted != 0
        grams[:, shift] = shifted * in_word
    return grams.view("<i8").ravel(), lengths_to_offsets(np.diff(offsets) + 1)


def estimate_likelihood_ratios(
    counts: DataFrame,
    classes: Sequence[tuple[Column, Column]],
    smoothings: Sequence[Smoothing],
) -> DataFrame:
    """Estimate log-likelihood ratios for each class pair and ``smoothing`` index from per-class ``gram`` counts.

    Pair ``i`` produces ``ratio_i``, log P(second class) - log P(first class). An ``entry`` is an n-gram or the bitwise
    complement of a context, and its ``weight`` measures that context's frequency. If an n-gram's discounted count is
    zero in every class, the shared model cancels out and the n-gram is omitted. Its ratio is that of its context's
    backoff weights, or 0 if the context is also omitted. The shared model ignores labels, so all pairs reuse it.

    Grouping n-grams by the last three bytes of their context lets every order from 4 up be estimated within a group,
    so one shuffle is enough. Lower orders are derived from the trigrams, of which valid UTF-8 has under three million.
    """
    fourgrams = counts.select(F.col("gram") % 2**32).toDF("gram").distinct()
    continuations = (
        fourgrams.groupBy(F.col("gram") % 2**24)
        .count()
        .toDF("gram", "count")
        .toArrow()
        .sort_by("gram")
    )
    trigrams = _build_shared_level(
        continuations["gram"].to_numpy(), continuations["count"].to_numpy(), 3
    )
    ratio_cols = [f"ratio_{i}" for i in range(len(classes))]

    def estimate_group(group: pa.Table) -> pa.Table:
        _, full_grams, *count_columns = (column.to_numpy() for column in group.columns)
        tables = []
        for index, smoothing in enumerate(smoothings):
            entries, *measures = _estimate_ratios(
                full_grams, count_columns, smoothing, trigrams
            )
            arrays = [
                np.full(len(entries), index, np.int32),
                entries,
                *(col.astype(np.float32) for col in measures),
            ]
            tables.append(
                pa.table(arrays, ["smoothing", "entry", "weight", *ratio_cols])
            )
        release_memory()
        return pa.concat_tables(tables)

    group = F.pmod(
        F.xxhash64(F.shiftright("gram", 8) % 2**24),
        F.lit(counts.count() // _GROUP_GRAMS + 1),
    )
    count_cols = (
        col.alias(f"count_{i}_{side}")
        for i, pair in enumerate(classes)
        for side, col in enumerate(pair)
    )
    schema = ", ".join(
        [
            "smoothing int, entry bigint, weight float",
            *(f"{name} float" for name in ratio_cols),
        ]
    )
    return (
        counts.select(group.alias("group"), "gram", *count_cols)
        .groupBy("group")
        .applyInArrow(estimate_group, schema)
    )


def _estimate_ratios(
    full_grams: np.ndarray,
    count_columns: list[np.ndarray],
    smoothing: Smoothing,
    trigrams: _NgramLevel,
) -> list[np.ndarray]:
    """Return the retained entries, their weights, and their log ratios for each pair of count columns."""
    grams, inverse = np.unique(full_grams % 256**smoothing.order, return_inverse=True)
    counts = np.array([np.bincount(inverse, column) for column in count_columns])
    discounted, backoff, context_ids = _apply_discount(
        grams, counts, smoothing.discount
    )
    probabilities = discounted + backoff[:, context_ids] * _backoff_probabilities(
        grams, smoothing.order, trigrams
    )
    weights = np.bincount(context_ids, counts.max(axis=0))

    retained = discounted.any(axis=0)
    retained_contexts, first_indices = np.unique(
        context_ids[retained], return_index=True
    )
    values = np.hstack([probabilities[:, retained], backoff[:, retained_contexts]])
    entries = np.append(grams[retained], ~(grams[retained][first_indices] >> 8))
    return [
        entries,
        weights[np.append(context_ids[retained], retained_contexts)],
        *np.log(values[1::2] / values[::2]),
    ]


def _build_shared_level(
    grams: np.ndarray,
    counts: np.ndarray,
    order: int,
    trigrams: _NgramLevel | None = None,
) -> _NgramLevel:
    (discounted,), (backoff,), context_ids = _apply_discount(
        grams, counts[None], _SHARED_DISCOUNT
    )
    return _NgramLevel(
        grams,
        discounted
        + backoff[context_ids] * _backoff_probabilities(grams, order, trigrams),
    )


def _backoff_probabilities(
    grams: np.ndarray, order: int, trigrams: _NgramLevel | None
) -> np.ndarray | float:
    """Return the shared model's probability of each distinct n-gram with its first byte dropped."""
    if order == 1:
        return 1 / 256
    # Continuation counts: a suffix is counted once per distinct preceding byte.
    suffixes, inverse, counts = np.unique(
        grams % 256 ** (order - 1), return_inverse=True, return_counts=True
    )
    level = (
        trigrams
        if order == 4
        else _build_shared_level(suffixes, counts, order - 1, trigrams)
    )
    return level.probabilities[np.searchsorted(level.grams, suffixes)][inverse]


def _apply_discount(
    grams: np.ndarray, counts: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return discounted probabilities and backoff weights per row of counts, and each sorted n-gram's context id."""
    is_new_context = np.diff(grams >> 8, prepend=-1) != 0
    starts = np.flatnonzero(is_new_context)
    context_ids = np.cumsum(is_new_context) - 1
    discounted = np.maximum(counts - discount, 0)
    totals = np.maximum(np.add.reduceat(counts, starts, axis=1), 1)
    return (
        discounted / totals[:, context_ids],
        1 - np.add.reduceat(discounted, starts, axis=1) / totals,
        context_ids,
    )


def sum_ratios(grams: np.ndarray, offsets: np.ndarray, ratios: pa.Table) -> np.ndarray:
    """Sum each ratio column over each word's n-grams. ``ratios`` must be sorted by its first column, ``entry``."""
    entries, *columns = (column.to_numpy() for column in ratios.columns)
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    indices = find_sorted_indices(entries, unique_grams)
    indices[indices < 0] = find_sorted_indices(
        entries, ~(unique_grams[indices < 0] >> 8)
    )
    gram_ratios = np.zeros((len(columns), len(unique_grams)))
    gram_ratios[:, indices >= 0] = [column[indices[indices >= 0]] for column in columns]
    return np.array(
        [
            np.bincount(offsets_to_segment_ids(offsets), row[inverse])
            for row in gram_ratios
        ],
        float,
    )


def with_word_ratios(
    words: DataFrame, ratios: DataFrame, order: int = ORDER
) -> DataFrame:
    """Add each ratio column, summed over the n-grams of each binary ``word``. ``words`` is scanned three times.

    Each group of words looks up its distinct n-grams and contexts once, so a task holds only the matching ratios.
    """
    cols = [name for name in ratios.columns if name.startswith("ratio_")]
    n_groups = (
        words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    ) // _GROUP_BYTES + 1
    grouped = words.withColumn(
        "group", F.pmod(F.xxhash64("word"), F.lit(n_groups))
    ).groupBy("group")

    def get_keys(group: pa.Table) -> pa.Table:
        grams = sorted_distinct(word_ngrams(group["word"].combine_chunks(), order)[0])
        entries = np.append(grams, ~sorted_distinct(grams >> 8))
        return pa.table(
            {"entry": entries, "group": pa.repeat(group["group"][0], len(entries))}
        )

    def append_ratio_sums(group: pa.Table, lookup: pa.Table) -> pa.Table:
        grams, offsets = word_ngrams(group["word"].combine_chunks(), order)
        for name, sums in zip(
            cols,
            sum_ratios(
                grams, offsets, lookup.select(["entry", *cols]).sort_by("entry")
            ),
        ):
            group = group.append_column(name, pa.array(sums))
        return group.drop_columns("group")

    lookup = grouped.applyInArrow(get_keys, "entry bigint, group bigint").join(
        ratios.select("entry", *cols), "entry"
    )
    schema = ", ".join(
        [*map(" ".join, words.dtypes), *(f"{name} double" for name in cols)]
    )
    return grouped.cogroup(lookup.groupBy("group")).applyInArrow(
        append_ratio_sums, schema
    )
