import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airledger.llm import batches
from airledger.llm.alignment import (
    align_tokens,
    count_pairs,
    groups,
    links,
    token_ids,
    score_links,
)
from airledger.llm.batches import lengths_to_offsets
from airledger.llm.encoders import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_FILE,
    ByteLevelEncoder,
    SentencePieceEncoder,
    tokenizer_file,
)
from airledger.llm.lockstep import A_ENDS, B_ENDS, merge_token_boundaries
from airledger.llm.queries import token_alignments
from airledger.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    make_document_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, make_df, read_table, to_tuples

A = Tokenizer.from_file(str(tokenizer_file(BYTE_LEVEL_FILE)))
A.encode_special_tokens = True
B = SentencePieceProcessor(model_file=str(tokenizer_file(SENTENCEPIECE_FILE)))

PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 32
]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


def piece_to_bytes(piece):
    return (
        bytes.fromhex(piece[3:5])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


@cache
def by_bytes(text):
    """Return both tokenizers' ids and the alignment links and groups by mapping each byte to its tokens."""
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = B.encode(text or "")
    a_tokens = [
        bytes(map(CHAR_TO_BYTE.get, A.id_to_token(token_id))) for token_id in a_ids
    ]
    b_tokens = [piece_to_bytes(B.id_to_piece(token_id)) for token_id in b_ids]
    if not text or not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
        return [], [], [], []
    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_tokens, b_tokens)
    )
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens)), 1)}
        for tokens in (a_tokens, b_tokens)
    )
    boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    token_groups = [
        (a_ids[a_from:a_to], b_ids[b_from:b_to])
        for (a_from, b_from), (a_to, b_to) in pairwise(boundaries)
    ]
    return a_ids, b_ids, sorted(set(zip(*byte_to_token))), token_groups


def serialize_groups(token_groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in token_groups
    )


def compute_link_stats(texts):
    """Return each text's best-link count and the sum of its links' document frequencies."""
    doc_pairs = [
        [(a_ids[a], b_ids[b]) for a, b in doc_links]
        for a_ids, b_ids, doc_links, _ in map(by_bytes, texts)
    ]
    counts = Counter(pair for pairs in doc_pairs for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in doc_pairs
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=30), max_size=6), st.integers(1, 40)
)
def test_merge_matches_sorted_boundaries_for_any_lane_size(end_flags, lane_tokens):
    end_flags = [flags and [*flags, A_ENDS | B_ENDS] for flags in end_flags]
    byte_flags = np.array([flag for flags in end_flags for flag in flags], int)
    ends = [np.flatnonzero(byte_flags & side) + 1 for side in (A_ENDS, B_ENDS)]
    offsets = [
        lengths_to_offsets(
            [sum(bool(flag & side) for flag in flags) for flags in end_flags]
        )
        for side in (A_ENDS, B_ENDS)
    ]
    assert merge_token_boundaries(*ends, *offsets, lane_tokens).to_pylist() == [
        bytes(filter(None, flags)) for flags in end_flags
    ]


def test_token_alignments_match_bytewise_reference(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(400),
        *(row[1] for row in read_table(small_dir, "documents")),
    ]
    expected = []
    for doc_id, (text, stats) in enumerate(zip(texts, compute_link_stats(texts))):
        a_ids, b_ids, doc_links, token_groups = by_bytes(text)
        digest = (
            hashlib.sha256(serialize_groups(token_groups).encode()).hexdigest()
            if token_groups
            else ""
        )
        expected.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                len(token_groups),
                len(doc_links),
                *stats,
                digest,
            )
        )
    assert (
        sorted(
            to_tuples(
                token_alignments(
                    spark, write_corpus(tmp_path, make_document_rows(texts))
                )
            )
        )
        == expected
    )
    assert any(text and not row[1] for text, row in zip(texts, expected))


@pytest.fixture(scope="module")
def aligned(spark):
    rows = [
        *make_document_rows([*EDGE_CASE_TEXTS[:-1], *generate_fuzz_texts(100)]),
        (None, "no id", None, None, None),
    ] * 2
    a_encoder = ByteLevelEncoder(tokenizer_file(BYTE_LEVEL_FILE), specials_as_text=True)
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "steps",
        "n_best",
        "pair",
        "documents",
        "others",
        "times",
    )
    return materialize(
        align_tokens(
            docs, a_encoder, SentencePieceEncoder(tokenizer_file(SENTENCEPIECE_FILE))
        )
    )


def test_steps_decode_to_links_and_groups(aligned):
    for text, actual_links, actual_groups, *ids in to_tuples(
        aligned.select("text", links(), groups(), *map(token_ids, "ab"))
    ):
        *expected_ids, expected_links, expected_groups = by_bytes(text)
        assert list(map(list, ids)) == expected_ids
        token_to_group = [
            group_id
            for group_id, (a_ids, _) in enumerate(expected_groups)
            for _ in a_ids
        ]
        assert list(actual_links) == [
            {"a": a, "b": b, "group": token_to_group[a]} for a, b in expected_links
        ]
        assert actual_groups == serialize_groups(expected_groups)


@pytest.mark.parametrize("broadcast_pairs", [0, 50, 10**6])
def test_link_scores_are_independent_of_broadcast_limit(aligned, broadcast_pairs):
    scored_df = score_links(aligned, materialize(count_pairs(aligned)), broadcast_pairs)
    texts = [text for (text,) in to_tuples(aligned, "text")]
    expected = Counter(
        (text, *stats, "mine") for text, stats in zip(texts, compute_link_stats(texts))
    )
    assert to_multiset(scored_df, "text", "n_best", "count_sum", "pair") == expected
    assert scored_df.columns == [*aligned.columns, "count_sum"]


def test_worker_releases_memory_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    for rows in batches.iter_row_slices(
        [pa.record_batch({"steps": [b"123", b"3"]})] * 2, "steps", 3
    ):
        events.append(len(rows))
    assert events == [1, 1, "released"] * 2
