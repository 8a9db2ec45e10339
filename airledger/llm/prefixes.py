"""Adaptive prefix filtering: find each document's rarest shingles and how many a similar document must share.

Shingles are ordered globally by ascending frequency. If two sets share ``o`` shingles, then for any ``m <= o`` their
prefixes of length ``size - o + m`` share at least ``m``. A larger ``m`` means more postings to scan but fewer pairs
to verify, so it is chosen per document (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

The ordering needs the document frequency of every shingle in the corpus. One row per shingle would be several times
the size of the text, so documents are hashed into chunks, and each chunk exchanges packed arrays with range
partitions of the hash space. Counts are pre-aggregated per chunk, so common shingles don't become hot keys.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from airledger.llm.batches import (
    binary_array,
    lengths_to_offsets,
    mix64,
    iter_slices,
    sorted_distinct,
    split_words,
    text_bytes,
)
from airledger.llm.frames import with_row_key

CHUNK_BYTES = 8 << 20
BITMAP_WORDS = 8

# Cost model: a document requires at most this many matches, and each match is assumed to halve its candidates.
_MAX_MATCHES = 8
_FILTER_PASS_RATE = 0.5

# Per-row overhead in a chunk, excluding the text.
_ROW_BYTES = 200

# Global counts are quantized to one byte on a log scale with this many steps per doubling. A count of 1 stays exact.
_STEPS = 8

_COUNTS_SCHEMA = "chunk int, part int, shingles binary, counts binary"
_TOTALS_SCHEMA = "chunk int, part int, totals binary"
_PROFILES_SCHEMA = (
    "row_key binary, doc_id bigint, n_shingles bigint, set_id binary, "
    "matches int, skipped int, prefix array<bigint>, rarity float, bitmap array<bigint>, text string"
)


def profile_documents(
    docs: DataFrame, width: int, threshold: Fraction, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one profile row per document, with its ``row_key``, ``doc_id`` and ``n_shingles``.

    The remaining columns are null if too many of a document's shingles are unique to it to reach the threshold:

    - ``set_id``: a 128-bit digest of the shingle set.
    - ``matches``: the number of prefix shingles a candidate must share.
    - ``prefix``: the prefix shingle hashes, excluding the first ``skipped``, which occur in no other document.
    - ``rarity``: the mean inverse shingle frequency, which is lowest at the center of a near-duplicate cluster.
    - ``bitmap``: the parity of the shingle count in each of 512 hash buckets.
    - ``text``: retained for verification.
    """
    total_bytes = docs.select(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    n_chunks = ceil((total_bytes or 1) / chunk_bytes)
    schema = to_arrow_schema(StructType.fromDDL(_PROFILES_SCHEMA))

    def group_by_chunk():
        chunk = (
            F.pmod(F.xxhash64("row_key"), F.lit(n_chunks)).cast("int").alias("chunk")
        )
        return (
            with_row_key(docs)
            .select(chunk, "row_key", "row.doc_id", "row.text")
            .groupBy("chunk")
        )

    def count_chunk_shingles(chunk: pa.Table) -> pa.Table:
        return _count_shingles(chunk, width, n_chunks)

    def profile_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_profiles(chunk, totals, width, threshold)), schema
        )

    totals = (
        group_by_chunk()
        .applyInArrow(count_chunk_shingles, _COUNTS_SCHEMA)
        .groupBy("part")
        .applyInArrow(_aggregate_counts, _TOTALS_SCHEMA)
    )
    return (
        group_by_chunk()
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(profile_chunk, _PROFILES_SCHEMA)
    )


def choose_match_count(frequencies: np.ndarray, overlap: int) -> int:
    """Return the lowest-cost match count for a set, given its ascending frequencies and required ``overlap``.

    The scan cost is the total length of the prefix's posting lists. The verification cost is the set size per candidate.
    """
    scan_costs = np.cumsum(frequencies - 1.0)[len(frequencies) - overlap :][
        :_MAX_MATCHES
    ]
    candidate_counts = scan_costs[0] * _FILTER_PASS_RATE ** np.arange(len(scan_costs))
    return int(np.argmin(scan_costs + len(frequencies) * candidate_counts)) + 1


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows = mix64(windows + hashes[offset : offset + len(windows)])
    return windows


def _hash_shingle_sets(chunk: pa.Table, width: int) -> list[np.ndarray]:
    shingle_sets = []
    for texts in iter_slices(chunk["text"].combine_chunks()):
        words = split_words(texts)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )[words.codes]
        windows = _window_hashes(hashes, width)
        for start, stop in pairwise(words.edges.tolist()):
            if stop - start >= width:
                shingle_sets.append(sorted_distinct(windows[start : stop - width + 1]))
            else:
                shingle_sets.append(
                    _window_hashes(hashes[start:stop], max(stop - start, 1))
                )
    return shingle_sets


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(values, offsets).cast(pa.binary())


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return (
        text_bytes(column.combine_chunks())[0].view(dtype)
        if len(column)
        else np.empty(0, dtype)
    )


def _count_shingles(chunk: pa.Table, width: int, n_partitions: int) -> pa.Table:
    """Count a chunk's shingles, returning one row per hash range partition.

    The high 32 bits of a hash select the partition, and only the low 32 bits are shuffled. Shingles that collide
    get their combined count in every chunk, which keeps the ordering consistent.
    """
    shingles, counts = np.unique(
        np.concatenate(_hash_shingle_sets(chunk, width)), return_counts=True
    )
    half_bits = np.uint64(32)
    partition_ids = (
        (shingles >> half_bits) * np.uint64(n_partitions) >> half_bits
    ).astype(np.int32)
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    offsets = np.append(starts, len(shingles))
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(starts)),
            "part": partition_ids[starts],
            "shingles": _pack(shingles.astype(np.uint32), offsets),
            "counts": _pack(counts.astype(np.uint32), offsets),
        }
    )


def _aggregate_counts(part: pa.Table) -> pa.Table:
    """Return the quantized global counts of each chunk's shingles in this partition, preserving their order."""
    codes = (
        pa.array(_unpack(part["shingles"], np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.bincount(codes, _unpack(part["counts"], np.uint32))
    quantized = np.rint(_STEPS * np.log2(totals)).clip(max=255).astype(np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(part["counts"]).to_numpy() // 4)
    return pa.table(
        {
            "chunk": part["chunk"],
            "part": part["part"],
            "totals": _pack(quantized[codes], offsets),
        }
    )


def _profiles(
    chunk: pa.Table, totals: pa.Table, width: int, threshold: Fraction
) -> Iterator[dict]:
    shingle_sets = _hash_shingle_sets(chunk, width)
    codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
    counts = np.exp2(_unpack(totals.sort_by("part")["totals"], np.uint8) / _STEPS)
    counts = np.split(
        counts[codes], lengths_to_offsets(list(map(len, shingle_sets)))[1:-1]
    )
    rows = chunk.select(["row_key", "doc_id"]).to_pylist()
    for row, text, shingles, frequencies in zip(
        rows, chunk["text"], shingle_sets, counts, strict=True
    ):
        row["n_shingles"] = size = len(shingles)
        overlap = ceil(threshold * size)
        n_singletons = int(np.count_nonzero(frequencies == 1))
        if 0 < overlap <= size - n_singletons:
            order = np.argsort(frequencies, kind="stable")
            match_count = choose_match_count(frequencies[order], overlap)
            bucket_counts = np.bincount(
                shingles.view(np.int64) % (64 * BITMAP_WORDS),
                minlength=64 * BITMAP_WORDS,
            )
            row |= {
                "set_id": xxh3_128_digest(shingles),
                "matches": match_count,
                "skipped": n_singletons,
                "prefix": shingles[
                    order[n_singletons : size - overlap + match_count]
                ].view(np.int64),
                "rarity": float(np.mean(1 / frequencies)),
                "bitmap": np.packbits(bucket_counts % 2).view(np.int64),
                "text": text,
            }
        yield row
