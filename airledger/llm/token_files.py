"""Store a corpus as binary files of token ids, in document order, for random access by a training job.

    <folder>/manifest.parquet     each file's name, size and offset in the corpus; written last
    <folder>/tokens-*.pfor        PFOR blocks | block offsets | document ids | document end offsets | footer

The three indexes are 64-bit integers. Tasks read and write the files directly through PyArrow, so the folder must
be accessible to all executors: a shared mount, HDFS or an object store.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import WriteConflictError
from airledger.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    iter_row_slices,
)
from airledger.llm.encoders import Encoder
from airledger.llm.frames import broadcast_with_code
from airledger.llm.patched_blocks import (
    BLOCK_IDS,
    PERCENTILE,
    pack_blocks,
    unpack_blocks,
)
from airledger.operators.joins import deal_out
from airledger.sources.files import FileSystem

FILE_BYTES = 256 << 20

_MANIFEST_FILE = "manifest.parquet"
_MANIFEST_SCHEMA = (
    "task bigint, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
)

# Block count, document id count, document count and magic bytes. Documents with a null id are stored last.
_FOOTER_FORMAT = "<3q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC_BYTES = b"PFORIDS1"
_INDEX_DTYPE = np.dtype("<i8")

_IDS_PER_BATCH = 1 << 20


class TokenFile:
    """Random-access reader for a token file. Only the requested blocks are read."""

    def __init__(self, source: BinaryIO):
        self._source = source
        index_end = source.seek(0, 2) - _FOOTER_BYTES
        num_blocks, num_doc_ids, num_docs, magic = (
            struct.unpack(_FOOTER_FORMAT, self._read(index_end, _FOOTER_BYTES))
            if index_end > 0
            else [None] * 4
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("This isn't a whole token file")
        index_bytes = (num_blocks + 1 + num_doc_ids + num_docs) * _INDEX_DTYPE.itemsize
        indexes = self._read(index_end - index_bytes, index_bytes).view(_INDEX_DTYPE)
        self._block_starts, self.doc_ids, doc_ends = np.split(
            indexes, [num_blocks + 1, num_blocks + 1 + num_doc_ids]
        )
        self.doc_edges = np.append(0, doc_ends)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, with offsets relative to this file."""
        if not 0 <= start <= stop <= self.doc_edges[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        offsets = self._block_starts[start // BLOCK_IDS : -(-stop // BLOCK_IDS) + 1]
        token_ids = unpack_blocks(
            self._read(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]
        )
        return token_ids[start % BLOCK_IDS :][: stop - start]

    def _read(self, offset: int, size: int) -> np.ndarray:
        self._source.seek(int(offset))
        return np.frombuffer(self._source.read(int(size)), np.uint8)


class _FileWriter:
    """Streams blocks to a token file, buffering only the indexes and one partial block in memory."""

    def __init__(self, url: str, file_index: int, percentile: float):
        # File names are unique per attempt, so a retried or speculative task never overwrites a file in the manifest.
        self._task = TaskContext.get().partitionId()
        self._name = (
            f"tokens-{self._task:07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.pfor"
        )
        fs, folder = _resolve_filesystem(url)
        fs.create_dir(folder)
        self._sink = fs.open_output_stream(f"{folder}/{self._name}")
        self._percentile = percentile
        self._block_starts = []
        self._doc_ids = []
        self._lengths = []
        self._unpacked = np.zeros(0, np.uint32)

    def size(self) -> int:
        return self._sink.tell() + 2 * _INDEX_DTYPE.itemsize * sum(
            map(len, self._lengths)
        )

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        token_ids = np.append(self._unpacked, token_ids)
        full_blocks, self._unpacked = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def close(self) -> pa.RecordBatch:
        """Finalize the file and return its manifest entry."""
        self._write_blocks(self._unpacked)
        block_offsets = np.concatenate([*self._block_starts, [self._sink.tell()]])
        doc_ids = np.concatenate(self._doc_ids)
        doc_ends = np.cumsum(np.concatenate(self._lengths))
        with self._sink as sink:
            sink.write(
                np.concatenate([block_offsets, doc_ids, doc_ends]).astype(_INDEX_DTYPE)
            )
            sink.write(
                struct.pack(
                    _FOOTER_FORMAT,
                    len(block_offsets) - 1,
                    len(doc_ids),
                    len(doc_ends),
                    _MAGIC_BYTES,
                )
            )
            stats = {
                "n_documents": len(doc_ends),
                "n_tokens": int(doc_ends[-1]),
                "n_bytes": sink.tell(),
            }
        return pa.RecordBatch.from_pylist(
            [{"task": self._task, "file": self._name, **stats}]
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, offsets = pack_blocks(token_ids, self._percentile)
        self._block_starts.append(self._sink.tell() + offsets[:-1])
        self._sink.write(data)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder | None = None,
    end_id: int | None = 0,
    percentile: float = PERCENTILE,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    Token ids come from applying ``encoder`` to the full ``text``, or from the ``ids`` column if there is no encoder;
    other columns are ignored. A null text or list is treated as empty, and a null or negative token id fails the job.
    Duplicate rows are all written, ties on ``doc_id`` are broken by content hash, and null ``doc_id`` values sort last.
    Empty input gives an empty manifest. Files roll over after the first slice of documents that reaches ``file_bytes``.

    Documents are ordered by a single range-partitioned sort, and each task encodes and writes its partition. Files
    missing from the manifest are orphans from lost tasks. Raises ``WriteConflictError`` if a manifest already exists.
    """
    spark = docs.sparkSession
    content_col = "text" if encoder else "ids"
    fs = FileSystem(spark)
    if fs.exists(f"{folder}/{_MANIFEST_FILE}/_SUCCESS"):
        raise WriteConflictError(f"{folder} already holds token files")
    url = fs.url(folder)
    broadcast_encoder = encoder and broadcast_with_code(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, file_index = None, 0
        for rows in iter_row_slices(batches, content_col):
            writer = writer or _FileWriter(url, file_index, percentile)
            writer.add(
                rows["doc_id"],
                *_flatten_with_end_id(
                    (
                        broadcast_encoder.value.encode(rows["text"])
                        if broadcast_encoder
                        else rows["ids"]
                    ),
                    end_id,
                ),
            )
            if writer.size() >= file_bytes:
                yield writer.close()
                writer, file_index = None, file_index + 1
        if writer:
            yield writer.close()

    # The input partition id is the last sort key, so the range partitioner can split even a run of identical rows.
    df = docs.select(
        F.col("doc_id").cast("long"), content_col, F.spark_partition_id().alias("split")
    )
    entries = df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64(content_col), "split"
    ).mapInArrow(write_partition, _MANIFEST_SCHEMA)
    file_offset = F.sum("n_tokens").over(Window.orderBy("task", "file")) - F.col(
        "n_tokens"
    )
    entries.withColumn("start", file_offset).drop("task").write.mode("append").parquet(
        f"{folder}/{_MANIFEST_FILE}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``n_documents``, ``n_tokens``, ``n_bytes`` and corpus token offset (``start``)."""
    return spark.read.parquet(f"{folder}/{_MANIFEST_FILE}")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, corpus token offset (``start``), ``n_tokens`` and ``ids``, including the end id.

    With ``as_bytes``, the ids are little-endian unsigned 32-bit integers in one binary value instead of an array.
    """
    url = FileSystem(spark).url(folder)

    def iter_document_batches(
        file: TokenFile, file_offset: int
    ) -> Iterator[pa.RecordBatch]:
        null_doc_ids = pa.nulls(len(file.doc_edges) - 1 - len(file.doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(file.doc_ids), null_doc_ids])
        batch_starts = np.flatnonzero(
            np.diff(file.doc_edges[:-1] // _IDS_PER_BATCH, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(doc_ids)]):
            doc_offsets = file.doc_edges[start : stop + 1]
            flat_ids = file.ids(doc_offsets[0], doc_offsets[-1])
            offsets = doc_offsets - doc_offsets[0]
            token_ids = (
                binary_array(flat_ids, offsets).cast(pa.binary())
                if as_bytes
                else list_array(flat_ids.astype(np.int64), offsets)
            )
            columns = [
                doc_ids[start:stop],
                file_offset + doc_offsets[:-1],
                np.diff(doc_offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(url)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from iter_document_batches(TokenFile(source), entry["start"])

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    return deal_out(read_manifest(spark, folder), "file").mapInArrow(
        read_partition, schema
    )


def _flatten_with_end_id(
    token_lists: pa.ListArray, end_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document lengths and flattened token ids, appending ``end_id`` to each document unless it is None."""
    lengths = token_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if token_lists.flatten().null_count:
        raise ValueError("A token id is null")
    ids = token_lists.flatten().cast(pa.uint32()).to_numpy()
    return (
        (lengths, ids)
        if end_id is None
        else (lengths + 1, np.insert(ids, lengths_to_offsets(lengths)[1:], end_id))
    )


def _resolve_filesystem(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", url))
