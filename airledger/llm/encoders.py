"""A common interface to the ``tokenizers`` and ``sentencepiece`` libraries for encoding Arrow batches of text.

Standard tokenizers never emit a token that spans a word and the following space. Texts are therefore split into
segments at those boundaries and each distinct segment is encoded once, which is several times faster. Other tokenizers
receive whole texts.
"""

import codecs
import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airledger.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    text_bytes,
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Default capacity of the token id cache and maximum byte length of a cached segment. A full cache takes about 100 MB.
MAX_CACHED_SEGMENTS = 690_000
_MEMORY_BYTES = 32

_SEGMENTS_PER_CALL = 512

# Byte-level vocabularies map printable bytes to the same character, and other bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# SentencePiece represents a space with this character.
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_PUNCTUATION = "!,.:;?"

# Latin, Greek and Cyrillic letters, which all recent Unicode versions classify the same way.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


def tokenizer_file(name: str, directory: str | Path | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text that is neither null nor empty."""
    data, offsets = text_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    return binary_array(
        np.insert(data, offsets[:-1][is_nonempty], ord(" ")),
        offsets + lengths_to_offsets(is_nonempty),
    )


class Encoder(ABC):
    """A tokenizer that is serialized to executors with its vocabulary. If broadcast, its cache persists across tasks."""

    def __init__(self, split_rules: dict[str, np.ndarray], memory_stretches: int):
        """Set the segment split rules and the cache capacity.

        ``split_rules`` maps delimiter characters to a lookup table, indexed by the two preceding bytes, of whether a
        text may be split before the delimiter. ``memory_stretches`` is the maximum number of cached segments.
        """
        self._cuts = split_rules
        self._capacity = memory_stretches
        self._memory = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens. Null texts are treated as empty."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for delimiters, can_split in self._cuts.items():
            indices = np.flatnonzero(
                np.logical_or.reduce(
                    [data == ord(delimiter) for delimiter in delimiters]
                )
            )
            is_boundary[indices] = can_split[
                data.take(indices - 2, mode="clip"), data.take(indices - 1, mode="clip")
            ]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        packed_ids = pa.array(
            self._recall(segments.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, id_offsets = text_bytes(packed_ids.take(segments.indices))
        return list_array(
            ids.view(np.int32),
            id_offsets[np.searchsorted(segment_offsets, text_offsets)] // 4,
        )

    @abstractmethod
    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""

    @abstractmethod
    def _run_library(self, segments: list[bytes]) -> Iterable[list[int]]: ...

    def _recall(self, segments: np.ndarray) -> list[bytes]:
        """Return the packed token ids of each segment, encoding only the cache misses.

        A full cache evicts its newest entries, because frequent words tend to be cached early.
        """
        cache = self._memory
        if len(cache) >= self._capacity:
            for _ in range(self._capacity // 16):
                cache.popitem()
        packed_ids = list(map(cache.get, segments))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
            batch = segments[indices].tolist()
            for index, segment, ids in zip(
                indices, batch, self._run_library(batch), strict=True
            ):
                packed_ids[index] = array("i", ids).tobytes()
                if len(segment) <= _MEMORY_BYTES and len(cache) < self._capacity:
                    cache[segment] = packed_ids[index]
        return packed_ids


class ByteLevelEncoder(Encoder):
    """An encoder for a byte-level ``tokenizer.json``.

    With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        path: str | Path,
        specials_as_text: bool = False,
        memory_stretches: int = MAX_CACHED_SEGMENTS,
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        self._is_standard = _has_standard_pretokenizer(json.loads(self._definition))
        self._tokenizer = self._model = None
        split_rules = {
            " \n": ~_build_suffix_table(_WHITE_SPACE),
            _PUNCTUATION: _build_suffix_table(_LETTERS),
        }
        super().__init__(split_rules if self._is_standard else {}, memory_stretches)

    def __getstate__(self) -> dict:
        # Pickling a tokenizer loses its encode_special_tokens setting, so drop it and rebuild it on first use.
        return vars(self) | {"_tokenizer": None, "_model": None}

    def spellings(self) -> pa.Array:
        definition = json.loads(self._definition)
        char_to_byte = {ord(char): byte for byte, char in enumerate(_ALPHABET)}
        vocab = definition["model"]["vocab"].items()
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    def _run_library(self, segments: list[bytes]) -> Iterable[list[int]]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._specials_as_text
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._model = self._tokenizer.model
        return map(self._encode_stretch, segments)

    def _encode_stretch(self, segment: bytes) -> list[int]:
        text = segment.decode(errors="replace")
        # Pre-tokenization takes twice as long as encoding, so pass plain words directly to the model.
        if self._is_standard and _PLAIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(segment, None, _ALPHABET)[0]
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceEncoder(Encoder):
    """An encoder for a SentencePiece model file."""

    def __init__(self, path: str | Path, memory_stretches: int = MAX_CACHED_SEGMENTS):
        self._processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self._pieces = [
            self._processor.id_to_piece(token_id)
            for token_id in range(self._processor.vocab_size())
        ]
        probe = f"a  b{_WHITE_SPACE} "
        keeps_spaces = self._processor.normalize(probe) == f" {probe}".replace(
            " ", _PIECE_SPACE
        )
        is_standard = keeps_spaces and not any(
            _PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in self._pieces
        )
        super().__init__(
            (
                {" ": ~_build_suffix_table(_WHITE_SPACE + _PIECE_SPACE)}
                if is_standard
                else {}
            ),
            memory_stretches,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return super().encode(add_prefix_space(texts))

    def spellings(self) -> pa.Array:
        def piece_to_bytes(token_id: int, piece: str) -> bytes:
            is_byte = self._processor.is_byte(token_id)
            return (
                bytes([int(piece.strip("<>"), 16)])
                if is_byte
                else piece.replace(_PIECE_SPACE, " ").encode()
            )

        return pa.array(
            [piece_to_bytes(*entry) for entry in enumerate(self._pieces)],
            pa.large_binary(),
        )

    def _run_library(self, segments: list[bytes]) -> Iterable[list[int]]:
        """Encode each segment without its leading space, which SentencePiece adds back unless the input is empty."""
        encoded = self._processor.encode(
            [segment[1:].decode(errors="replace") for segment in segments],
            num_threads=1,
        )
        space_ids = [self._processor.piece_to_id(_PIECE_SPACE)]
        return (
            space_ids if segment == b" " else ids
            for segment, ids in zip(segments, encoded, strict=True)
        )


def _build_suffix_table(characters: str) -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end the UTF-8 encoding of any of ``characters``."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _has_standard_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer can safely encode segments independently.

    This requires the standard byte-level pre-tokenizer, no normalizer or dropout, and no added token that can occur
    inside a word or span a segment boundary.
    """
    config = definition["pre_tokenizer"] or {}
    is_standard = (
        config.get("type") == "ByteLevel"
        and config.get("use_regex")
        and not config["add_prefix_space"]
    )
    is_split_safe = all(
        re.fullmatch(rf"<[^\s{_PUNCTUATION}]+>", token["content"])
        and not (token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return bool(
        is_standard
        and is_split_safe
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
    )
