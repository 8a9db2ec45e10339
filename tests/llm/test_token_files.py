import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from airledger.errors import WriteConflictError
from airledger.llm.batches import iter_slices
from airledger.llm.encoders import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_FILE,
    ByteLevelEncoder,
    SentencePieceEncoder,
    tokenizer_file,
)
from airledger.llm.patched_blocks import pack_blocks, unpack_blocks
from airledger.llm.queries import token_file_round_trip
from airledger.llm.token_files import TokenFile, read_token_files, write_token_files
from tests import support
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    make_document_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, disable_partition_coalescing, read_table, to_tuples

TOKENIZER_PATH = tokenizer_file(BYTE_LEVEL_FILE)


def encode_with_reference(texts, path=TOKENIZER_PATH):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 200)), max_size=8),
    st.sampled_from([0.1, 50, 90, 100]),
    st.integers(0, 2**32),
)
def test_blocks_round_trip_for_any_bit_width(runs, percentile, seed):
    rng = np.random.default_rng(seed)
    ids = np.array(
        [
            token_id
            for bit_width, length in runs
            for token_id in rng.integers(0, 2**bit_width, length)
        ],
        np.uint32,
    )
    assert np.array_equal(unpack_blocks(*pack_blocks(ids, percentile))[: len(ids)], ids)


def test_block_uses_percentile_bit_width_and_patches_outliers():
    offsets = [i % 8 for i in range(128)]
    offsets[5], offsets[77] = 5 + (300 << 3), 5 + (1 << 3)
    data, block_boundaries = pack_blocks(np.array(offsets, np.uint32) + 1000)
    low_bits = sum(offset % 8 << 3 * i for i, offset in enumerate(offsets)).to_bytes(
        48, "little"
    )
    assert data.tobytes() == struct.pack(
        "<IBBB", 1000, 3, 2, 2
    ) + low_bits + struct.pack("<BBHH", 5, 77, 300, 1)
    assert block_boundaries.tolist() == [0, 61]
    assert len(pack_blocks(np.full(128, 2**32 - 1, np.uint32))[0]) == 7


def test_chunked_encoding_matches_reference_tokenizer_on_full_texts(tmp_path):
    char_context_texts = [
        f"{char} a{char}, {char}b {char}.\n{char}  {char}\n"
        for char in map(chr, range(0x3001))
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(3000), *char_context_texts]
    encoder = ByteLevelEncoder(TOKENIZER_PATH, memory_stretches=1000)
    actual = [
        ids
        for batch in iter_slices(pa.array(texts), 5000)
        for ids in encoder.encode(batch).to_pylist()
    ]
    assert actual == encode_with_reference(texts)
    assert encoder.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]

    model_path = tokenizer_file(SENTENCEPIECE_FILE)
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(
        [text or "" for text in texts]
    )
    assert (
        SentencePieceEncoder(model_path).encode(pa.array(texts)).to_pylist() == expected
    )

    strip_tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    strip_tokenizer.normalizer = normalizers.Strip()
    strip_tokenizer.save(str(tmp_path / "other.json"))
    actual = ByteLevelEncoder(tmp_path / "other.json").encode(pa.array(texts))
    assert actual.to_pylist() == encode_with_reference(texts, tmp_path / "other.json")


def test_round_trip_query_matches_sequential_encoding(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(50),
        *(row[1] for row in read_table(small_dir, "documents")),
    ]
    rows = [(3 * doc_id - 40, *rest) for doc_id, *rest in make_document_rows(texts)]
    encoded_docs = [[*ids, 0] for ids in encode_with_reference(texts)]
    expected = [
        (
            row[0],
            end - len(ids),
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for row, ids, end in zip(rows, encoded_docs, accumulate(map(len, encoded_docs)))
    ]
    with disable_partition_coalescing(spark):
        result_df = token_file_round_trip(
            spark, write_corpus(tmp_path, random.Random(1).sample(rows, len(rows)))
        )
    assert sorted(to_tuples(result_df)) == expected


def test_token_files_handle_edge_case_rows_task_retries_and_range_reads(
    spark, tmp_path
):
    class FailOnceEncoder(ByteLevelEncoder):
        def encode(self, texts):
            if self._memory and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost executor")
            return ByteLevelEncoder.encode(self, texts)

    rows = [
        *sorted(make_document_rows(EDGE_CASE_TEXTS) * 2, key=lambda row: row[0]),
        (None, "no id", None, None, None),
    ]
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows[::-1]), "ids", "start", "split"
    )
    output_dir = tmp_path / "a b é"
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        manifest_df = write_token_files(
            docs,
            str(output_dir),
            FailOnceEncoder(TOKENIZER_PATH),
            end_id=50256,
            file_bytes=200,
        )
    expected = [(*ids, 50256) for ids in encode_with_reference(row[1] for row in rows)]
    stored_df = read_token_files(spark, str(output_dir)).orderBy("start")
    assert to_tuples(stored_df, "doc_id", "ids") == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]

    entries = to_tuples(manifest_df, "file", "start", "n_tokens", "n_bytes")
    all_ids = [token_id for ids in expected for token_id in ids]
    assert 1 < len(entries) < len(list(output_dir.glob("*.pfor")))
    for file_name, start, n_tokens, n_bytes in entries:
        assert (output_dir / file_name).stat().st_size == n_bytes
        with open(output_dir / file_name, "rb") as stream:
            for low, high in [
                (0, 0),
                (0, n_tokens),
                (n_tokens // 3, n_tokens // 2),
                (n_tokens - 1, n_tokens),
                (n_tokens, n_tokens),
            ]:
                assert (
                    TokenFile(stream).ids(low, high).tolist()
                    == all_ids[start + low : start + high]
                )
    with pytest.raises(ValueError, match="whole token file"):
        TokenFile(pa.BufferReader((output_dir / entries[0][0]).read_bytes()[:-1]))
    with pytest.raises(WriteConflictError):
        write_token_files(docs, str(output_dir), ByteLevelEncoder(TOKENIZER_PATH))


def test_pretokenized_ids_are_written_unchanged_with_ties_broken_by_content(
    spark, tmp_path
):
    def write_and_read(rows, name):
        docs = spark.createDataFrame(rows, "doc_id int, ids array<bigint>")
        write_token_files(docs, f"{tmp_path}/{name}", end_id=None)
        return to_tuples(
            read_token_files(spark, f"{tmp_path}/{name}").orderBy("doc_id", "start"),
            "ids",
        )

    rows = [(1, None), (2, []), (3, [2**32 - 1, 0]), (4, [1]), (4, [2]), (4, [3])]
    actual = write_and_read(rows, "forwards")
    assert actual[:3] == [
        ((),),
        ((),),
        ((2**32 - 1, 0),),
    ] and actual == write_and_read(rows[::-1], "backwards")
    with pytest.raises(PythonException):
        write_and_read([(1, [-1])], "negative")
