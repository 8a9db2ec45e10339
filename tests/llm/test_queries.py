"""Compare corpus queries with reference SQL on sample and edge-case data, and check empty inputs."""

import random
import re
from collections import Counter

import pytest

from airledger.llm import queries
from airledger.plain_sql import load_plain_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connect_corpus_duckdb,
    make_document_rows,
    write_corpus,
)
from tests.support import to_multiset, read_table, query_multiset, to_tuples


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rng = random.Random(1)
    phrases = [
        "CC-BY cc by.CC_BY",
        "cc",
        "by all rights",
        "reserved",
        "ALL\nRIGHTS\n\nRESERVED é",
    ]
    phrases.append("general public license")
    repetitive_texts = [
        " ".join(rng.choices("abc", k=rng.randint(4, 60))) for _ in range(60)
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [0.0, float("-inf")],
    ]
    vectors = [
        (vec_id, [rng.randint(-2, 2) / 3, rng.randint(-2, 2) / 3])
        for vec_id in range(-40, 90)
    ]
    vectors += [(100 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    rows = make_document_rows([*EDGE_CASE_TEXTS[:-1], *phrases, *repetitive_texts])
    return write_corpus(tmp_path_factory.mktemp("odd"), rows, vectors=vectors)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.quality_verdicts, "base_quality_counts"),
        (queries.license_labels, "license_phrases"),
        (queries.infill_digests, "infill_digests"),
    ],
)
def test_query_matches_reference_sql(spark, request, tables, query, statement):
    data_dir = request.getfixturevalue(tables)
    connection = connect_corpus_duckdb(data_dir)
    columns = connection.sql(load_plain_sql(statement)).columns
    assert to_multiset(query(spark, data_dir), *columns) == query_multiset(
        connection, statement
    )


def test_base_quality_counts_match_python_reference(spark, odd_dir):
    expected = []
    for doc_id, text, *_ in read_table(odd_dir, "documents"):
        words = re.findall(r"[^ \t-\r]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(ngrams)
        n_repeat_words = len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )
        metrics = (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        failed = len(words) < 10 or 5 * n_repeat_words > len(words)
        expected.append(
            (doc_id, *metrics, len(lines) - len(set(lines)), n_repeat_words, failed)
        )
    assert (
        sorted(row[:7] for row in to_tuples(queries.quality_verdicts(spark, odd_dir)))
        == expected
    )


def test_shard_assignments_match_global_sort_by_fractional_rank(spark, odd_dir):
    select_exprs = (
        "source",
        "xxhash64(0, doc_id)",
        "pmod(xxhash64(0, source), 1048576)",
        "doc_id",
    )
    rows = to_tuples(
        queries.read_table(spark, odd_dir, "documents").selectExpr(*select_exprs)
    )
    fractional_ranks = {}
    for source, doc_hash, source_offset, doc_id in rows:
        sorted_hashes = sorted(row[1] for row in rows if row[0] == source)
        fractional_ranks[doc_id] = (
            sorted_hashes.index(doc_hash) + source_offset / 2**20
        ) / len(sorted_hashes)
    shards = [position * 8 // len(rows) for position in range(len(rows))]
    assignments = enumerate(
        zip(sorted(fractional_ranks, key=fractional_ranks.get), shards)
    )
    expected = [
        (doc_id, shard, position - shards.index(shard))
        for position, (doc_id, shard) in assignments
    ]
    assert sorted(
        to_tuples(queries.shard_manifest(spark, odd_dir), "doc_id", "shard", "slot")
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.token_round_trip,
        queries.quality_verdicts,
        queries.quality_ablations,
        queries.nearest_vectors,
        queries.license_labels,
        queries.page_main_texts,
        queries.shard_manifest,
        queries.source_mix_usage,
        queries.toxicity_scores,
        queries.token_file_round_trip,
        queries.infill_digests,
        queries.token_alignments,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).toArrow().num_rows == 0
