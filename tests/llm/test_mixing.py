import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.llm.mixing import Schedule, SourceMix, capped_targets, permute
from airledger.llm.queries import source_mix_usage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df, disable_partition_coalescing, to_tuples


def compute_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[i] for i in capped)
        share = Fraction(
            remaining,
            sum(weight for i, weight in enumerate(weights) if i not in capped),
        )
        targets = [
            3 * size if i in capped else share * weights[i]
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 3 * size}
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.sampled_from([5, 2, 1])),
        min_size=1,
        max_size=12,
    )
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert capped_targets(
        sizes, list(map(Fraction, weights)), 3
    ) == compute_capped_targets(sizes, weights)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_index_permutations_are_bijections_that_differ_by_key(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2**63)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or np.mean(permutations[0] == permutations[1]) < 0.3


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    schedule = Schedule(
        [70_000, 20_000, 10_003],
        list(map(Fraction, [40_000, 29_994, 30_009])),
        1,
        500,
        seed=0,
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)))
    )
    assert np.array_equal(offsets + counts, counts.cumsum(axis=0))
    assert counts.sum(axis=0).tolist() == [40_000, 29_994, 30_009]
    assert set(counts[:-1].sum(axis=1)) == {500}
    assert 0.5 < counts[:-1, 0].var() / (500 * 0.4 * 0.6) < 3


def assert_near_targets(usage_df):
    assert usage_df.filter("taken > 3 * size").isEmpty()
    totals_df = usage_df.groupBy("source", "source_size", "target").agg(
        F.sum("size"), F.sum("taken")
    )
    rows = to_tuples(totals_df.orderBy(F.asc_nulls_last("source")))
    targets = compute_capped_targets(
        [row[3] for row in rows], ([5, 2, 1] * len(rows))[: len(rows)]
    )
    for (_, source_size, target, size, sampled_words), expected in zip(
        rows, targets, strict=True
    ):
        assert (
            source_size == size
            and target == pytest.approx(expected)
            and abs(sampled_words - target) <= 0.5
        )


def test_sample_corpus_mix_matches_targets_to_nearest_word(spark, medium_dir):
    assert_near_targets(source_mix_usage(spark, medium_dir))


def test_sources_smaller_than_one_block_meet_targets(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        make_document_rows(["word " * 50] * 60, [f"{i:02d}" for i in range(30)]),
    )
    assert_near_targets(SourceMix(docs).usage())


def test_usage_matches_word_level_block_attribution(spark):
    rng = random.Random(20)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        make_document_rows(
            ["w " * rng.choice([0, 1, 7, 40]) for _ in range(90)], [*"abbbbbb", None]
        ),
    )
    mix = SourceMix(docs, block_words=16, shard_blocks=20)
    word_doc_ids = {}
    expected_counts = Counter()
    for source_no, _, size, doc_id in sorted(
        to_tuples(mix._laid_out, "source_no", "start", "size", "doc_id")
    ):
        word_doc_ids.setdefault(source_no, []).extend([doc_id] * size)
    for source_no, block, word_count in to_tuples(
        mix.slots, "source_no", "block", "slot_words"
    ):
        expected_counts.update(word_doc_ids[source_no][16 * block :][:word_count])
    assert Counter(dict(to_tuples(mix.usage(), "doc_id", "taken"))) == expected_counts


def test_usage_documents_and_blocks_have_consistent_word_counts(spark):
    rng = random.Random(10)
    texts = [
        "\n".join(f"{doc_id}:{i}" for i in range(rng.choice([0, 1, 7, 40, 300])))
        for doc_id in range(200)
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        make_document_rows(
            texts, ["B", *"aaaaaaaaaaaa", "é", "é", None, None, None, None]
        ),
    )
    options = {"block_words": 16, "shard_blocks": 50}
    mix = SourceMix(docs, **options)
    assert_near_targets(mix.usage())

    blocks = [
        (shard, slot, "\n".join(texts).split())
        for shard, slot, *_, texts in to_tuples(mix.blocks())
    ]
    assert sorted(shard * 50 + slot for shard, slot, _ in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(words) != 16 for *_, words in blocks) <= 4 * 3
    word_counts = Counter(word for *_, words in blocks for word in words)
    assert word_counts == Counter(
        word for (text,) in to_tuples(mix.documents(), "text") for word in text.split()
    )
    usage_by_doc = Counter(dict(to_tuples(mix.usage(), "doc_id", "taken")))
    assert usage_by_doc == Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    )

    with disable_partition_coalescing(spark):
        assert to_multiset(
            SourceMix(docs.repartition(7), **options).usage()
        ) == to_multiset(mix.usage())
    assert to_multiset(SourceMix(docs, seed=1, **options).usage()) != to_multiset(
        mix.usage()
    )


def test_single_source_returns_all_non_blank_documents(spark):
    rows = [
        *make_document_rows(EDGE_CASE_TEXTS, [None]),
        (None, "no id", None, None, None),
    ] * 2
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "start", "epoch", "spans"
    )
    mix = SourceMix(docs)
    assert to_multiset(mix.usage(), "size", "taken") == Counter(
        (len((row[1] or "").encode().split()),) * 2 for row in rows
    )
    assert mix.documents().columns == docs.columns
    assert to_multiset(mix.documents(), "doc_id", "text") == Counter(
        row[:2] for row in rows if (row[1] or "").strip()
    )


def test_applies_explicit_weights_and_enforces_max_sources(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, make_document_rows(["four words in each"] * 30)
    )
    assert to_multiset(SourceMix(docs, {"a": 2, None: 1}).documents(), "source") == {
        ("a",): 20,
        (None,): 10,
    }
    with pytest.raises(ValueError, match="more than 2 sources"):
        SourceMix(docs, max_sources=2)
