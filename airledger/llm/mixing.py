"""Resample the sources of a corpus to target weights, using blocks with a fixed word count.

1. Shuffle each source's documents, concatenate them and split them into blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Map a source's n-th slot to a block through a pseudorandom permutation. Each epoch (one pass over the source)
   uses its own permutation, so no block repeats until all the others have been used.
4. Join slots to blocks on source and block index. A source's last slot is truncated to meet its target.

These steps use only word counts. Text is read again only when the mixed documents or blocks are requested.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle, islice
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import concat_ranges, mix64
from airledger.llm.frames import (
    WORD_PATTERN,
    join_original_rows,
    with_row_key,
    text_or_empty,
)
from airledger.operators.joins import join_on
from airledger.sources.scratch import materialize

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
MAX_SOURCES = 1_000_000


class SourceMix:
    """A weighted mix of documents (``doc_id``, ``source``, ``text``) with the same total word count as the input.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the sources in code
    point order, nulls last. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed
    to the other sources by weight. Each source meets its target to the nearest word. The result is deterministic
    for a given ``seed``, regardless of input partitioning.

    Texts that are null or have no words have size 0 and are never sampled. Null is treated as a regular source, ids
    may be null or duplicated, and duplicate rows count as separate documents. Empty input gives empty results. One
    row per source is collected and broadcast, so more than ``max_sources`` sources raises ``ValueError``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS,
        max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS,
        seed: int = 0,
        max_sources: int = MAX_SOURCES,
    ):
        spark = docs.sparkSession
        self._docs, self._block_words = docs, block_words
        word_count = (
            F.regexp_count(text_or_empty("row.text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        shuffle_key = F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("draw")
        doc_sizes = materialize(
            with_row_key(docs).select(
                "row_key", "row.doc_id", "row.source", word_count, shuffle_key
            )
        )

        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
        sources = totals.limit(max_sources + 1).toArrow().sort_by("source")
        if sources.num_rows > max_sources:
            raise ValueError(f"There are more than {max_sources} sources")
        sizes = sources["source_size"].to_pylist()
        targets = capped_targets(
            sizes, _resolve_weights(sources["source"].to_pylist(), weights), max_epochs
        )
        plan = pa.table(
            {
                "source": sources["source"],
                "source_no": np.arange(len(sizes), dtype=np.int32),
                "source_size": sources["source_size"],
                "target": np.array(targets, np.float64),
                "piles": np.array(
                    [isqrt(row_count) for row_count in sources["rows"].to_pylist()],
                    np.int64,
                ),
            }
        )
        self._laid_out = materialize(
            _with_start_offsets(
                join_on(doc_sizes, F.broadcast(spark.createDataFrame(plan)), ["source"])
            )
        )

        schedule = Schedule(sizes, targets, block_words, shard_blocks, seed)
        self.slots = spark.range(schedule.shards).mapInArrow(
            schedule.fill,
            "shard bigint, slot int, source_no int, epoch int, block bigint, slot_words int",
        )

    def pieces(self) -> DataFrame:
        """Return the span (``first_word``, ``n_words``) each document contributes to each ``shard`` and ``slot``."""
        block_words = self._block_words
        block_expr = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block"
        return (
            self._laid_out.filter("size > 0")
            .selectExpr(
                "row_key", "doc_id", "source", "source_no", "start", "size", block_expr
            )
            .withColumn(
                "first_word", F.expr(f"int(greatest(block * {block_words} - start, 0))")
            )
            # Force a sort-merge join: the planner estimates the slots' size from the shard ids and would broadcast them.
            .join(self.slots.hint("merge"), ["source_no", "block"])
            .withColumn(
                "n_words",
                F.expr(
                    f"int(least(block * {block_words} + slot_words - start, size)) - first_word"
                ),
            )
            .filter("n_words > 0")
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and sampled word count (``taken``)."""
        join_keys = ["source_no", "start", "size"]
        sampled_counts = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        return self._laid_out.join(sampled_counts, join_keys, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        A source's last epoch may sample only some of a document's blocks; ``text`` then contains only those words.
        """
        doc_spans = (
            self.pieces()
            .groupBy("row_key", "start", "epoch")
            .agg(
                F.expr("sum(n_words) = max(size) AS is_whole"),
                F.expr(
                    "sort_array(collect_list(struct(first_word, n_words))) AS spans"
                ),
            )
        )
        text = F.when(F.col("is_whole"), F.col("row.text")).otherwise(
            F.rtrim(F.concat_ws("", _extract_span_texts()))
        )
        return (
            join_original_rows(doc_spans, self._docs)
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return each block's training position (``shard``, ``slot``), ``source``, ``doc_ids`` and ``texts``."""
        span = F.struct("shard", "slot", "start", "first_word", "n_words")
        doc_spans = (
            self.pieces().groupBy("row_key").agg(F.collect_list(span).alias("spans"))
        )
        span_texts = join_original_rows(doc_spans, self._docs).select(
            "row.doc_id",
            "row.source",
            F.inline(F.arrays_zip("spans", _extract_span_texts())).alias(
                "span", "text"
            ),
        )
        return (
            span_texts.groupBy("span.shard", "span.slot", "source")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(span.start, doc_id, text))) AS pieces"
                )
            )
            .selectExpr(
                "shard",
                "slot",
                "source",
                "pieces.doc_id AS doc_ids",
                "pieces.text AS texts",
            )
        )


class Schedule:
    """A deterministic assignment of blocks to slots. Each shard is computed independently and is safe to retry."""

    def __init__(
        self,
        sizes: list[int],
        targets: list[Fraction],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = seed
        self._full_blocks = np.array(sizes, np.int64) // block_words
        self._blocks = -(-np.array(sizes, np.int64) // block_words)
        epochs, remainders = np.divmod(
            np.array(list(map(round, targets)), np.int64),
            np.array(sizes, np.int64).clip(1),
        )
        self.quotas = epochs * self._blocks - (-remainders // block_words)
        self._last_words = (remainders - 1) % block_words + 1
        self.shards = ceil(self.quotas.sum() / shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot counts per source for all preceding shards and for this shard.

        Independent samples would miss the quotas and could exceed ``max_epochs``. Instead, the shard range is
        repeatedly bisected: the left half samples from the range's quotas and the right half gets the remainder.
        """
        prior_counts = np.zeros_like(self.quotas)
        quotas = self.quotas
        low = 0
        high = self.shards
        while high - low > 1:
            mid = (low + high) // 2
            left_counts = _sample_capped_multinomial(
                np.random.default_rng([self._seed, low, high]),
                (mid - low) * self._shard_blocks,
                quotas,
            )
            if shard < mid:
                quotas, high = left_counts, mid
            else:
                prior_counts = prior_counts + left_counts
                quotas = quotas - left_counts
                low = mid
        return prior_counts, quotas

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            prior_counts, counts = self.source_counts(shard)
            source = np.repeat(np.arange(len(counts)), counts)
            sample_index = concat_ranges(prior_counts, counts)
            epoch, block = np.divmod(sample_index, self._blocks[source])
            slot_words = np.where(
                sample_index == self.quotas[source] - 1,
                self._last_words[source],
                self._block_words,
            )
            # Keep a source's partial block last so that an incomplete epoch samples only full blocks.
            is_full = block < self._full_blocks[source]
            keys = mix64(
                mix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(self._seed)
            )
            block[is_full] = permute(
                block[is_full], self._full_blocks[source][is_full], keys[is_full]
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard, np.int64),
                    "slot": np.random.default_rng([self._seed, shard, shard])
                    .permutation(len(source))
                    .astype(np.int32),
                    "source_no": source.astype(np.int32),
                    "epoch": epoch.astype(np.int32),
                    "block": block,
                    "slot_words": slot_words.astype(np.int32),
                }
            )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[Fraction], max_epochs: int
) -> list[Fraction]:
    """Allocate the total size by weight, capping each source at ``max_epochs`` times its size."""
    targets = [Fraction(0)] * len(sizes)
    remaining_words = sum(sizes)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range.
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = (
                right,
                left
                ^ mix64(right + keys[pending] + np.uint64(round_index << 56)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to the quotas, resampling any slots that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _resolve_weights(
    sources: list[str | None], weights: Mapping[str | None, float] | Sequence[float]
) -> list[Fraction]:
    if isinstance(weights, Mapping):
        resolved = [weights.get(source, 0) for source in sources]
    else:
        resolved = list(islice(cycle(weights), len(sources)))
    if len(resolved) < len(sources) or any(weight < 0 for weight in resolved):
        raise ValueError("Every source needs a weight that isn't negative")
    return list(map(Fraction, resolved))


def _with_start_offsets(docs: DataFrame) -> DataFrame:
    """Add ``start``, each document's word offset within its source.

    A source with n documents is hashed into sqrt(n) buckets, so each running sum covers at most about sqrt(n) rows.
    """
    docs = docs.withColumn("pile", F.pmod("draw", "piles"))

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    buckets = docs.groupBy("source_no", "pile").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn(
        "base", sum_preceding_sizes(Window.partitionBy("source_no").orderBy("pile"))
    ).drop("size")
    start = F.col("base") + sum_preceding_sizes(
        Window.partitionBy("source_no", "pile").orderBy("draw", "row_key")
    )
    return (
        docs.join(buckets, ["source_no", "pile"])
        .withColumn("start", start)
        .drop("draw", "piles", "pile", "base")
    )


def _extract_span_texts() -> Column:
    """Extract the text of each of a row's ``spans``, preserving the whitespace after each word."""

    def slice_spans(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.concat_ws(
                "", F.slice(words, span.first_word + 1, span.n_words)
            ),
        )

    return F.transform(
        F.array(F.regexp_extract_all("row.text", F.lit(rf"{WORD_PATTERN}\s*"), 0)),
        slice_spans,
    )[0]
