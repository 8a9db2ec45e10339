"""Align two tokenizations of the same texts to transfer labels or logits between vocabularies.

Tokens whose byte ranges overlap are *linked*, and token boundaries shared by both sides split them into *groups*.
Counting linked id pairs over a corpus shows which token of B most often corresponds to each token of A.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airledger.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    map_slices,
    offsets_to_segment_ids,
    find_sorted_indices,
    release_memory,
    iter_row_slices,
    iter_slices,
    sorted_distinct,
    struct_array,
    text_bytes,
)
from airledger.llm.encoders import Encoder, add_prefix_space
from airledger.llm.frames import append_fields, broadcast_with_code, split_top_by_weight
from airledger.llm.lockstep import (
    A_ENDS,
    B_ENDS,
    SHARED_BOUNDARY,
    Links,
    merge_token_boundaries,
    unpack_ids,
)

# Maximum number of id pairs to broadcast, most frequent first. The rest are joined, so this doesn't affect results.
MAX_BROADCAST_PAIRS = 4_000_000

_ALIGNMENT_COLUMNS = ("steps", "a_ids", "b_ids")
_BATCH_BYTES = 1 << 20
_BATCH_LINKS = 1 << 18


class _PrefixSpaceTokenizer:
    """Tokenizer wrapper that encodes each text with a prefix space, which some tokenizers add automatically."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._spellings = encoder.spellings()
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._adds_space = (
            self._spelled(encoder.encode(pa.array(["a"])))[0].as_py().startswith(b" ")
        )

    def encode(
        self, texts: pa.Array, prefixed_texts: pa.Array
    ) -> tuple[pa.ListArray, pa.Array]:
        """Return each text's token ids and whether they decode exactly to the prefixed text."""
        ids = self._encoder.encode(texts if self._adds_space else prefixed_texts)
        return ids, pc.equal(self._spelled(ids), prefixed_texts)

    def ends(self, ids: pa.ListArray) -> np.ndarray:
        return np.cumsum(self._lengths[ids.flatten().to_numpy()])

    def packed(self, ids: pa.ListArray) -> pa.Array:
        dtype = "<u2" if len(self._lengths) <= 2**16 else "<u4"
        return binary_array(ids.flatten().to_numpy().astype(dtype), _list_offsets(ids))

    def _spelled(self, ids: pa.ListArray) -> pa.Array:
        data, token_offsets = text_bytes(self._spellings.take(ids.flatten()))
        return binary_array(data, token_offsets[_list_offsets(ids)])


def _list_offsets(ids: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(ids.value_lengths().to_numpy())


def align_tokens(docs: DataFrame, encoder_a: Encoder, encoder_b: Encoder) -> DataFrame:
    """Tokenize the full ``text``, prefixed with a space, with both encoders and add the ids and their alignment.

    Adds the counts ``n_a``, ``n_b`` and ``n_groups``, ``steps`` (one byte per link), and ``a_ids`` and ``b_ids``.
    The ids are packed as binary because arrays take several times more memory to read back. Use ``token_ids``,
    ``links`` and ``groups`` to unpack these columns.

    A text gets no tokens if it is null or empty, or if either tokenizer fails to round-trip it, since it then can't be
    aligned by byte offset. Duplicate rows are preserved, other columns pass through unless they share a name with one
    of the six new columns, and empty input gives empty output. No shuffle is required.
    """
    broadcast_tokenizers = broadcast_with_code(
        docs.sparkSession,
        (_PrefixSpaceTokenizer(encoder_a), _PrefixSpaceTokenizer(encoder_b)),
    )

    def align_slice(texts: pa.Array) -> pa.Array:
        tokenizers = broadcast_tokenizers.value
        prefixed_texts = add_prefix_space(texts)
        (a_ids, a_is_exact), (b_ids, b_is_exact) = (
            tokenizer.encode(texts, prefixed_texts) for tokenizer in tokenizers
        )
        is_alignable = pc.and_(a_is_exact, b_is_exact)
        a_ids, b_ids = (
            pc.if_else(is_alignable, ids, pa.scalar([], ids.type))
            for ids in (a_ids, b_ids)
        )
        steps = merge_token_boundaries(
            tokenizers[0].ends(a_ids),
            tokenizers[1].ends(b_ids),
            _list_offsets(a_ids),
            _list_offsets(b_ids),
        )
        step_codes, link_offsets = text_bytes(steps)
        return struct_array(
            n_a=a_ids.value_lengths(),
            n_b=b_ids.value_lengths(),
            n_groups=np.diff(
                lengths_to_offsets(step_codes == SHARED_BOUNDARY)[link_offsets]
            ),
            steps=steps,
            a_ids=tokenizers[0].packed(a_ids),
            b_ids=tokenizers[1].packed(b_ids),
        )

    result_ddl = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, steps: binary, a_ids: binary, b_ids: binary>"
    return append_fields(
        docs, map_slices(align_slice, result_ddl, F.col("text"), _BATCH_BYTES)
    )


def _apply_alignment_udf(func: Callable[[Links], pa.Array], result_ddl: str) -> Column:
    """Apply ``func`` to the links in a non-iterator UDF, so multiple calls in a query share one transfer of the ids."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        results = (
            func(Links.of(*batch_slice.flatten()))
            for batch_slice in iter_slices(batch, _BATCH_LINKS)
        )
        results = pa.concat_arrays([result.cast(arrow_type) for result in results])
        release_memory()
        return results

    return apply(F.struct(*_ALIGNMENT_COLUMNS))


def token_ids(side: str) -> Column:
    """Unpack an aligned row's token ids for side ``a`` or ``b`` into an array."""

    def unpack(rows: pa.StructArray) -> pa.Array:
        packed_ids, counts = rows.flatten()
        offsets = lengths_to_offsets(counts.to_numpy())
        return list_array(unpack_ids(packed_ids, offsets[-1]), offsets)

    return map_slices(unpack, "array<int>", F.struct(f"{side}_ids", f"n_{side}"))


def links() -> Column:
    """Return an aligned row's links in order, as the zero-based indices of both tokens and of their ``group``."""

    def decode_steps(steps: pa.Array) -> pa.Array:
        step_codes, offsets = text_bytes(steps)

        def count_preceding(boundary_mask: int) -> np.ndarray:
            counts = lengths_to_offsets(step_codes & boundary_mask == boundary_mask)
            return counts[:-1] - counts[offsets][offsets_to_segment_ids(offsets)]

        return list_array(
            struct_array(
                a=count_preceding(A_ENDS),
                b=count_preceding(B_ENDS),
                group=count_preceding(SHARED_BOUNDARY),
            ),
            offsets,
        )

    return map_slices(
        decode_steps,
        "array<struct<a: int, b: int, group: int>>",
        F.col("steps"),
        _BATCH_LINKS,
    )


def groups() -> Column:
    """Serialize an aligned row's groups of ids as ``a1,a2|b1;a3|b2,b3``; empty if the row has no tokens."""
    return _apply_alignment_udf(Links.written_groups, "string")


def groups_digest() -> Column:
    """Return the SHA-256 of ``groups``, hashed in the UDF that builds that large string; empty if there are no tokens."""

    def hash_groups(batch_links: Links) -> pa.Array:
        texts = batch_links.written_groups().to_numpy(zero_copy_only=False)
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text else "" for text in texts],
            pa.string(),
        )

    return _apply_alignment_udf(hash_groups, "string")


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each ``a_id`` and ``b_id``, and flag each a_id's top pair as ``is_best``.

    Each row counts as one document, and all tied pairs are flagged. Tasks pre-aggregate counts to avoid hot keys.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches, "steps", _BATCH_LINKS):
            batch_links = Links.of(*rows.columns)
            encoded_pairs = pa.array(batch_links.pairs()).dictionary_encode()
            deduped_codes = sorted_distinct(
                offsets_to_segment_ids(batch_links.edges) << 32
                | encoded_pairs.indices.to_numpy()
            ) & (2**32 - 1)
            yield pa.record_batch(
                {
                    "pair": encoded_pairs.dictionary,
                    "documents": np.bincount(deduped_codes),
                }
            )

    partial_counts = aligned_df.select(*_ALIGNMENT_COLUMNS).mapInArrow(
        compute_partial_counts, "pair bigint, documents bigint"
    )
    pairs = partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    pairs = pairs.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", f"int(pair % {2**32}) AS b_id", "documents"
    )
    # Each window partition is bounded by the vocabulary size of B.
    return pairs.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(
    aligned_df: DataFrame,
    pairs: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add ``n_best``, a row's number of best-pair links, and ``count_sum``, the sum of its links' document counts.

    Links whose pair isn't in ``pairs`` contribute nothing. Both inputs are scanned repeatedly and should be materialized.
    The most frequent pairs are scored with a broadcast lookup. Only the rest, which include no hot keys, are joined.
    """
    pairs = pairs.selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id AS pair",
        "documents",
        "int(is_best) AS is_best",
    )
    frequent_pairs, rare_pairs = split_top_by_weight(
        pairs, "documents", max_broadcast_pairs
    )
    broadcast_table = aligned_df.sparkSession.sparkContext.broadcast(
        frequent_pairs.toArrow().sort_by("pair").combine_chunks()
    )
    temp_col = f"weighed_{uuid.uuid4().hex}"
    scored_df = aligned_df.withColumn(temp_col, _score_broadcast_links(broadcast_table))
    totals = {name: F.col(temp_col)[name] for name in ("n_best", "count_sum")}
    if rare_pairs is not None:
        join_key = F.sha2(F.to_json(F.struct("a_ids", "b_ids")), 256).alias(
            f"{temp_col}_key"
        )
        unmatched_df = scored_df.select(join_key, f"{temp_col}.others").dropDuplicates(
            [f"{temp_col}_key"]
        )
        sums = F.expr(
            "struct(sum(times * is_best) AS n_best, sum(times * documents) AS count_sum)"
        )
        rare_links_by_key = (
            unmatched_df.select(f"{temp_col}_key", F.inline("others"))
            .join(rare_pairs, "pair")
            .groupBy(f"{temp_col}_key")
        )
        scored_df = scored_df.select("*", join_key).join(
            rare_links_by_key.agg(sums.alias(f"{temp_col}_rest")),
            f"{temp_col}_key",
            "left",
        )
        totals = {
            name: subtotal + F.coalesce(f"{temp_col}_rest.{name}", F.lit(0))
            for name, subtotal in totals.items()
        }
    return scored_df.withColumns(totals).drop(
        temp_col, f"{temp_col}_key", f"{temp_col}_rest"
    )


def _score_broadcast_links(broadcast_table: Broadcast) -> Column:
    """Sum a row's scores for pairs in the broadcast table, and list unmatched pairs with their counts in ``others``."""

    def score_slice(batch_links: Links) -> pa.Array:
        encoded_pairs = pa.array(batch_links.pairs()).dictionary_encode()
        pair_codes = encoded_pairs.indices.to_numpy()
        table_indices = find_sorted_indices(
            broadcast_table.value["pair"].to_numpy(),
            encoded_pairs.dictionary.to_numpy(),
        )
        matches = broadcast_table.value.take(
            pa.array(table_indices, mask=table_indices < 0)
        )
        n_best, count_sum = (
            batch_links.per_document(matches[name].fill_null(0).to_numpy()[pair_codes])
            for name in ("is_best", "documents")
        )
        unmatched_indices = np.flatnonzero((table_indices < 0)[pair_codes])
        doc_indices = np.searchsorted(batch_links.edges, unmatched_indices, "right") - 1
        doc_pair_keys, counts = np.unique(
            doc_indices << 32 | pair_codes[unmatched_indices], return_counts=True
        )
        unmatched_pairs = struct_array(
            pair=encoded_pairs.dictionary.take(doc_pair_keys & (2**32 - 1)),
            times=counts,
        )
        unmatched_pairs = list_array(
            unmatched_pairs,
            np.searchsorted(doc_pair_keys >> 32, np.arange(len(batch_links.edges))),
        )
        return struct_array(n_best=n_best, count_sum=count_sum, others=unmatched_pairs)

    others_ddl = "others: array<struct<pair: bigint, times: bigint>>"
    return _apply_alignment_udf(
        score_slice, f"struct<n_best: bigint, count_sum: bigint, {others_ddl}>"
    )
