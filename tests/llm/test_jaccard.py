import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from airledger.llm.jaccard import JaccardJoin
from airledger.llm.prefixes import choose_match_count, profile_documents
from tests.brute_force import find_connected_components
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df, to_tuples


def shingles(text, width):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_expected_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def expected_components(sets, threshold):
    component_ids = {
        member: min(group)
        for group in find_connected_components(find_expected_pairs(sets, threshold))
        for member in group
    }
    return Counter(
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in enumerate(sets)
    )


@pytest.fixture(scope="module")
def texts():
    """Return variants above and below the thresholds, an edit chain, texts sharing a passage, and edge cases."""
    rng = random.Random(2)
    passage = generate_prose(rng, 60)
    edit_chain = [generate_prose(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    bases = [
        generate_prose(rng, length) for length in (4, 9, 12, 20, 40, 80, 80, 200, 900)
    ]
    variants = [
        apply_random_edits(rng, base, rng.randint(0, 1 + len(base) // 150))
        for base in bases
        for _ in range(14)
    ]
    numeric_texts = [
        " ".join(map(str, range(length))) for length in (10, 11, 12, 13, 14)
    ]
    corpus = [
        *edit_chain,
        *variants,
        *numeric_texts,
        *(f"{passage} {generate_prose(rng, rng.randint(0, 20))}" for _ in range(25)),
    ]
    return [
        *rng.sample(corpus, len(corpus)),
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]


@pytest.mark.parametrize(
    "width, threshold", [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 2))]
)
def test_links_and_components_match_brute_force(spark, texts, width, threshold):
    join = JaccardJoin(
        documents(spark, texts),
        width,
        float(threshold),
        chunk_bytes=50_000,
        tile_rows=8,
    )
    sets = [shingles(text, width) for text in texts]
    assert to_multiset(join.components()) == expected_components(sets, threshold)

    sets_by_id = {
        set_id: sets[doc_id] for doc_id, set_id in to_tuples(join.membership())
    }
    links = Counter(
        (frozenset([sets_by_id[left_id], sets_by_id[right_id]]), *sizes)
        for left_id, right_id, *sizes in to_tuples(join.links())
    )
    pairs = {
        (sets[a], sets[b])
        for a, b in find_expected_pairs(sets, threshold)
        if sets[a] != sets[b]
    }
    assert links == Counter(
        {(frozenset([a, b]), len(a & b), len(a | b)) for a, b in pairs}
    )


def test_prefix_is_extended_only_while_cheaper_than_verification():
    assert choose_match_count(np.array([1] * 10 + [2] + [10**6] * 89), overlap=90) == 1
    assert (
        choose_match_count(np.array([1] * 10 + [3, 3, 3] + [10**6] * 87), overlap=90)
        == 3
    )
    assert choose_match_count(np.array([5, 5]), overlap=1) == 1


def test_shingle_frequencies_are_aggregated_across_chunks(spark, texts):
    frequencies = Counter(shingle for text in texts for shingle in shingles(text, 3))
    profiles_df = profile_documents(
        documents(spark, texts), 3, Fraction(9, 10), chunk_bytes=20_000
    )
    rows = to_tuples(
        profiles_df.filter("set_id IS NOT NULL"), "doc_id", "skipped", "matches"
    )
    assert all(
        skipped
        == sum(frequencies[shingle] == 1 for shingle in shingles(texts[doc_id], 3))
        for doc_id, skipped, _ in rows
    )
    assert len({matches for *_, matches in rows}) > 2


@pytest.mark.parametrize("originals", [0, 1000])
def test_clusters_many_near_duplicates_without_generating_all_pairs(
    spark, monkeypatch, originals
):
    rng = random.Random(3)
    input_row_counts = []
    original_candidates = JaccardJoin._candidates
    monkeypatch.setattr(
        JaccardJoin,
        "_candidates",
        lambda join, df: input_row_counts.append(df.count())
        or original_candidates(join, df),
    )
    base = generate_prose(rng, 200)
    near_duplicates = [base] * originals + [
        apply_random_edits(rng, base, 2) for _ in range(3000 - originals)
    ]
    assert to_multiset(
        JaccardJoin(documents(spark, near_duplicates)).components(), "component_id"
    ) == {(0,): 3000}
    assert sum(input_row_counts) < 60 * len(near_duplicates)


def test_deduplication_keeps_one_complete_row_per_component(spark):
    rng = random.Random(4)
    first, second, third = (generate_prose(rng, 100) for _ in range(3))
    pairs = [
        (None, first),
        (7, first),
        (7, first),
        (9, first + " end"),
        (7, second),
        (None, third),
        (1, ""),
        (2, ""),
    ]
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*pair, None, None, None) for pair in pairs]),
        "set_id",
        "chunk",
    )
    join = JaccardJoin(docs)
    assert to_multiset(join.components(), "doc_id", "component_id") == Counter(
        [(None, 7), (7, 7), (7, 7), (9, 7), (7, 7), (None, None), (1, 1), (2, 2)]
    )
    assert to_multiset(join.link_counts()) == Counter(
        [(None, 3), (7, 3), (7, 3), (9, 3), (7, 0), (None, 0), (1, 0), (2, 0)]
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(7, first), *pairs[4:]]
    )
