import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airledger.llm.queries import shard_manifest
from airledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, make_df, disable_partition_coalescing, to_tuples

SIZES = {"hot": 2001, "warm": 800, None: 400, "cool": 83, "rare": 9}


@pytest.fixture
def docs(spark):
    sources = list(Counter(SIZES).elements())
    return make_df(
        spark, DOCUMENTS_SCHEMA, make_document_rows(["text"] * len(sources), sources)
    )


def assert_balanced_and_contiguous(assignments, n_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1


def test_shards_and_shard_prefixes_preserve_source_distribution(spark, docs):
    with disable_partition_coalescing(spark):
        rows = to_tuples(assign_shards(docs), "shard", "slot", "source")
    assert_balanced_and_contiguous([row[:2] for row in rows], 8)
    for shard in range(8):
        for prefix_length in (100, len(rows)):
            counts = Counter(
                source
                for row_shard, slot, source in rows
                if row_shard == shard and slot < prefix_length
            )
            assert all(
                abs(counts[name] - counts.total() * size / len(rows)) < 3
                for name, size in SIZES.items()
            )


def test_shuffle_depends_on_seed_and_not_on_partitioning(spark, docs):
    assignments = to_multiset(assign_shards(docs), "doc_id", "shard", "slot")
    with disable_partition_coalescing(spark):
        assert (
            to_multiset(assign_shards(docs.repartition(5)), "doc_id", "shard", "slot")
            == assignments
        )
    assert (
        to_multiset(assign_shards(docs, seed=1), "doc_id", "shard", "slot")
        & assignments
    ).total() < 30
    assert len({shard for doc_id, shard, _ in assignments if doc_id < 100}) == 8


def test_null_and_duplicate_rows_get_unique_slots(spark):
    rows = [(None,) * 5] * 3 + [(1, "a", "en", "s", 1)] * 2
    sharded_df = assign_shards(
        add_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, rows), "shard", "rank", "fraction"
        )
    )
    assert to_multiset(
        sharded_df, "doc_id", "text", "lang", "source", "n_chars"
    ) == Counter(rows)
    assert_balanced_and_contiguous(to_tuples(sharded_df, "shard", "slot"), 8)


def test_written_shards_are_sorted_by_slot(spark, docs, tmp_path):
    with disable_partition_coalescing(spark):
        write_shards(docs, str(tmp_path / "shards"), shards=3)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assignments = [
        (int(path.parent.name[-1]), slot)
        for path in files
        for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert assignments == sorted(assignments) and len(assignments) == sum(
        SIZES.values()
    )
    assert_balanced_and_contiguous(assignments, 3)


def test_manifest_records_text_size_and_checksum(spark, tmp_path):
    manifest_df = shard_manifest(
        spark, write_corpus(tmp_path, make_document_rows(EDGE_CASE_TEXTS))
    )
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert sorted(
        to_tuples(manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in enumerate(encoded_texts)
    ]
