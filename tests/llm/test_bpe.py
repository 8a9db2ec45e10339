import hashlib
import json
import os
import random
from itertools import accumulate
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec, decode, encode
from airledger.llm.queries import token_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import read_table, to_tuples

PIECES = [
    *"aab  \n\t'!.é\u0301Σİ\u00a0\u2003\u0085😀7",
    *"'s 'LL <|endoftext|> <|ENDOFTEXT|> </w> the".split(),
]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    return BytePairCodec.from_file(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def assert_tokenizers_agree(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual = codec.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == expected
    assert codec.decode(actual).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_codec_matches_reference_on_edge_cases_and_long_texts(both):
    rng = random.Random(5)
    long_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in (ascii_lowercase, "ab", "!.", "漢字é")
    ]
    assert_tokenizers_agree(
        both,
        [
            *EDGE_CASE_TEXTS,
            *long_words,
            "a<|startoftext|>b <|endoftext|><|endoftext|> <|end",
        ],
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(PIECES)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_codec_matches_reference_on_arbitrary_texts(both, texts):
    assert_tokenizers_agree(both, texts)


def test_full_cache_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr("airledger.llm.bpe._MEMORY_BYTES", 100)
    for text in EDGE_CASE_TEXTS[:-1] * 2:
        assert_tokenizers_agree(both, [text])


def test_forced_splits_fall_on_token_boundaries(both):
    codec, reference = both
    word = "".join(random.Random(6).choices(ascii_lowercase + "éß", k=3000))
    tokens = [token.removesuffix("</w>") for token in reference.encode(word).tokens]
    split_offsets = np.flatnonzero(
        codec.forced_cuts(np.array(list(map(ord, "".join(tokens)))))
    )
    assert len(split_offsets) > 100
    assert set(split_offsets) <= {0, *accumulate(map(len, tokens))}


def test_lossless_tokenizer_round_trips_with_conflicting_columns(spark):
    codec = BytePairCodec.from_file(tokenizer_path("byte_bpe_50k.json"))
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "ids", "decoded"
    )
    rows = to_tuples(decode(encode(docs, codec), codec), "doc_id", "decoded", "size")
    assert sorted(rows) == [
        (doc_id, text or "", "mine") for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]


def test_decode_skips_null_and_unknown_ids(both):
    codec, reference = both
    decoded = codec.decode(pa.array([[0], None, [], [64, None, -1, 10**6, 127]])[1:])
    assert decoded.to_pylist() == ["", "", reference.decode([64, 127])]


def test_rejects_unsupported_tokenizer_definitions():
    definition = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(definition | {"pre_tokenizer": {"type": "Whitespace"}})
    with pytest.raises(ValueError, match="every space"):
        BytePairCodec(
            definition
            | {"pre_tokenizer": definition["pre_tokenizer"]["pretokenizers"][-1]}
        )
    definition["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        BytePairCodec(definition)


def test_sample_digests_match_reference(spark, medium_dir):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, *_ in read_table(medium_dir, "documents"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(to_tuples(token_round_trip(spark, medium_dir))) == sorted(expected)
