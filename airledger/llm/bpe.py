"""Byte-pair encoding by forced-boundary splitting.

A merge can only join two bytes that are adjacent in some vocabulary token. Any other byte pair forces a token
boundary, so a word splits into fragments that are encoded independently and then concatenated. This allows merges to
be vectorized across all fragments in a batch, and it breaks up hashes, encoded data and other very long words.
"""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airledger.llm.batches import (
    SMALL_SLICE_LENGTH,
    binary_array,
    lengths_to_offsets,
    list_array,
    map_slices,
    struct_array,
    text_bytes,
)
from airledger.llm.frames import append_fields

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MEMORY_BYTES = 32 << 20
_NO_MERGE = np.iinfo(np.int32).max

# Byte-level vocabularies map printable bytes to the same character, and all other bytes to characters from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)))
}
# Special tokens pass through the encoder as single-character placeholder words, starting at this code point.
_FIRST_SPECIAL = 0x200

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# A tokenizer must pre-tokenize this text identically whether or not it is first split before its spaces.
_PROBE_TEXT = "It's  a test, of 12 345 (words) .\n Done "


class BytePairCodec:
    """BPE encoder and decoder built from the vocabulary and merges of a byte-level ``tokenizer.json``.

    Normalization and pre-tokenization are delegated to the ``tokenizers`` library so that its Unicode tables apply.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(config)
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        overrides = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        self._front_end = Tokenizer.from_str(json.dumps(config | overrides))

        self._specials = {
            token["content"]: chr(_FIRST_SPECIAL + index)
            for index, token in enumerate(added_tokens)
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        probe = " ".join([_PROBE_TEXT, *self._specials]).encode()
        if self._words([probe])[0] != self._words(re.split(rb"(?<=\S)(?= )", probe))[0]:
            raise ValueError(
                "Only tokenizers that end a word before every space are supported"
            )

        # Row 0 holds each character's token id within a word, and row 1 its end-of-word token id.
        self._letter_ids = np.zeros((2, _FIRST_SPECIAL + len(added_tokens)), np.int32)
        self._letter_ids[:, _FIRST_SPECIAL:] = [token["id"] for token in added_tokens]
        for char in _CHAR_TO_BYTE:
            self._letter_ids[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]

        self._joinable = np.zeros((self._letter_ids.shape[1],) * 2, bool)
        for left, right in {
            pair
            for token in vocabulary
            for pair in pairwise(token.removesuffix(suffix))
        }:
            self._joinable[ord(left), ord(right)] = True

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, self._merged = (
            np.array(merge_ids, np.int64).reshape(-1, 3).T
        )
        _check_merge_order(left_ids, right_ids, self._merged)
        self._pairs = pd.Index(left_ids << 32 | right_ids)

        id_to_token = {token_id: token for token, token_id in vocabulary.items()} | {
            t["id"]: t["content"] for t in added_tokens
        }
        self._token_ids = pa.array(list(id_to_token), pa.int64())
        self._separator = b"" if config["decoder"] else b" "
        self._spellings = pa.array(
            list(
                map(
                    _token_bytes if config["decoder"] else str.encode,
                    id_to_token.values(),
                )
            )
        )
        self._forget()

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "BytePairCodec":
        """Load a tokenizer config, defaulting to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Duplicate space-delimited segments are encoded only once."""
        data, text_offsets = text_bytes(texts)
        offsets = _segment_offsets(data, text_offsets)
        segments = binary_array(data, offsets).dictionary_encode()
        ids_per_segment = self._encode_stretches(segments.dictionary).take(
            segments.indices
        )
        return list_array(
            ids_per_segment.values,
            ids_per_segment.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If the config has no decoder, tokens are joined with spaces."""
        vocab_indices = pc.index_in(ids.flatten(), self._token_ids)
        valid_prefix_counts = lengths_to_offsets(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_prefix_counts[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            list_array(self._spellings.take(vocab_indices.drop_null()), offsets),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def forced_cuts(self, chars: np.ndarray) -> np.ndarray:
        """Return a mask of characters that must start a token because no token joins them to the previous one."""
        return ~self._joinable[np.roll(chars, 1), chars]

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct segment. Results are cached across calls, up to a fixed byte limit."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Looking up cached segments in the input builds a much smaller hash table than the reverse lookup.
        match_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        words, word_counts = self._words(cache_misses.to_pylist())
        ids, id_offsets = self._encode_words(words)
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                list_array(ids, id_offsets[lengths_to_offsets(word_counts)]),
            ]
        )
        return self._known_ids.take(cache_indices)

    def _words(self, segments: list[bytes]) -> tuple[list[str], list[int]]:
        """Pre-tokenize segments and return the words, in the vocabulary's alphabet, and the word count per segment."""
        normalize = (
            self._front_end.normalizer.normalize_str
            if self._front_end.normalizer is not None
            else str
        )
        pre_tokenize = self._front_end.pre_tokenizer.pre_tokenize_str
        words, counts = [], []
        for segment in segments:
            start = len(words)
            for piece in self._special_pattern.split(segment.decode(errors="replace")):
                if piece in self._specials:
                    words.append(self._specials[piece])
                elif piece:
                    words += [word for word, _ in pre_tokenize(normalize(piece))]
            counts.append(len(words) - start)
        return words, counts

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the word offsets into them."""
        chars = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        offsets = lengths_to_offsets(list(map(len, words)))
        is_boundary = np.zeros(len(chars) + 1, bool)
        is_boundary[offsets] = True
        symbols = self._letter_ids[is_boundary[1:].view(np.uint8), chars]
        ids = self._merge_fragments(symbols, is_boundary[:-1] | self.forced_cuts(chars))
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]

    def _merge_fragments(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each character, or -1. ``is_start`` marks the start of each fragment.

        Each iteration applies every fragment's lowest-rank merge and removes the fragments with no merges left.
        """
        ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, is_start, positions)
        while len(symbols):
            starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished_indices = np.flatnonzero(~is_active)
            ids[positions[finished_indices]] = symbols[finished_indices]

            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaa", so merge only every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0)
            )
            merge_indices = merge_indices[(merge_indices - run_starts) % 2 == 0]
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            is_active[merge_indices + 1] = False

            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            positions = positions[active_indices]
            is_start = is_start[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks(symbols, is_start, stale_indices)
        return ids

    def _ranks(
        self, symbols: np.ndarray, is_start: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging each symbol at ``indices`` with the next symbol in its fragment."""
        ranks = self._pairs.get_indexer(
            symbols[indices].astype(np.int64) << 32
            | symbols.take(indices + 1, mode="wrap")
        )
        return np.where(
            (ranks < 0) | is_start.take(indices + 1, mode="wrap"), _NO_MERGE, ranks
        ).astype(np.int32)


def encode(
    docs: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each full ``text`` and, optionally, the round-tripped ``decoded`` text.

    Null or empty text yields no ids. Special token strings map to their ids, and no special tokens are inserted. Rows
    are encoded independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return (
            struct_array(ids=ids, decoded=codec.decode(ids))
            if with_decoded
            else struct_array(ids=ids)
        )

    fields = "ids: array<int>, decoded: string" if with_decoded else "ids: array<int>"
    return append_fields(
        docs,
        map_slices(
            encode_slice, f"struct<{fields}>", F.col("text"), SMALL_SLICE_LENGTH
        ),
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the ``decoded`` text of each row's ``ids``. Null and unknown ids are skipped; a null list gives empty text."""
    return df.withColumn("decoded", map_slices(codec.decode, "string", F.col("ids")))


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets between texts and before each space that follows a visible character. No word spans them."""
    space_indices = np.flatnonzero(data[2:] == ord(" "))
    prev_bytes = data[space_indices + 1]
    second_prev_bytes = data[space_indices]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices + 2] = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~np.isin(second_prev_bytes, _UNICODE_SPACE_BYTES)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _step_types(step: dict | None) -> set[str]:
    substeps = step and (step.get("normalizers") or step.get("pretokenizers"))
    return (
        set().union(*map(_step_types, substeps))
        if substeps
        else {step["type"]} if step else set()
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if not (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and _step_types(config["normalizer"]) <= {"NFC", "NFD", "Lowercase", "Replace"}
        and {"ByteLevel"}
        <= _step_types(config["pre_tokenizer"])
        <= {"ByteLevel", "Split"}
        and _step_types(config["decoder"]) <= {"ByteLevel"}
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _check_merge_order(
    left_ids: np.ndarray, right_ids: np.ndarray, merged_ids: np.ndarray
) -> None:
    """Check that no merge enables an earlier one, since each merge is applied to all its occurrences at once."""
    rank_by_token_id = {
        token_id: rank for rank, token_id in enumerate(merged_ids.tolist())
    }
    for rank, pair in enumerate(
        zip(left_ids.tolist(), right_ids.tolist(), strict=True)
    ):
        if any(rank_by_token_id.get(token_id, -1) >= rank for token_id in pair):
            raise ValueError(f"Merge {rank} uses a token that a later merge makes")
