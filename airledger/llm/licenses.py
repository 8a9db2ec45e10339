"""License notice detection using an exact set containment join between text blocks and templates.

A block is a paragraph, delimited by lines that contain no words. Its tokens are word bigrams, so matching ignores
line wrapping, comment markers and punctuation but is sensitive to word order. Tokens that appear in no template
cannot contribute to an overlap and are dropped early.

Multi-paragraph templates are matched against multi-paragraph blocks. A template's ``span`` is the next power of two
above 1.25 times its word count, and each block consists of all paragraphs that overlap two consecutive spans of a
text. Every occurrence is therefore fully contained in some block, regardless of its paragraph breaks.

With tokens sorted by ascending corpus frequency, a block that contains ``needed`` of a template's ``n`` tokens

- has at least that many tokens (length filter),
- contains one of the template's first ``n - needed + 1`` tokens (prefix filter), and
- has at least ``needed`` tokens from the first shared token onward (positional filter).
"""

from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    list_array,
    map_slices,
    concat_ranges,
    sorted_distinct,
    split_words,
    struct_array,
    text_bytes,
)
from airledger.llm.license_templates import PHRASES, TEMPLATES
from airledger.sources.scratch import materialize

THRESHOLD = 0.85

_SCAN_RESULT_SCHEMA = """struct<
    n_words: bigint,
    phrases: array<struct<first_word: bigint, label: string>>,
    blocks: array<struct<first_word: bigint, n_words: bigint, span: bigint, tokens: array<bigint>>>
>"""


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) with its ``n_words`` and license matches in text order.

    ``phrases`` lists the ``first_word`` and ``label`` of every exact phrase match.
    ``notices`` lists the ``first_word``, ``n_words``, ``label`` and ``containment`` of every block that contains at
    least ``threshold`` of a template's tokens. Words are zero-indexed, split on non-alphanumeric ASCII characters, and
    lowercased (A-Z only).

    Null or empty text yields zero words and empty lists. ``doc_id`` is not a join key, so null ids, duplicate ids and
    duplicate rows each get their own result. Other columns are ignored, and empty input produces empty output. Nothing
    larger than the templates is collected or broadcast.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    catalogue = _Catalogue(
        list(templates), phrases, Fraction(threshold).limit_denominator(10**6)
    )
    scan_col = map_slices(catalogue.read, _SCAN_RESULT_SCHEMA, F.col("text")).alias(
        "reading"
    )
    # Materialize so that all downstream consumers see the same generated row ids.
    scanned = materialize(
        docs.select("doc_id", scan_col).select(
            F.monotonically_increasing_id().alias("serial"), "doc_id", "reading.*"
        )
    )
    blocks = scanned.selectExpr("serial", "inline(blocks)")
    frequencies = (
        blocks.filter("span = 0")
        .selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .count()
    )
    ranks, prefixes = catalogue.prefix_index(dict(frequencies.collect()))
    rank_lookup = F.expr(f"array({', '.join(map(str, ranks))})")

    notices = (
        blocks.withColumn(
            "ranks",
            F.sort_array(
                F.transform("tokens", lambda token: rank_lookup[token.cast("int")])
            ),
        )
        .selectExpr(
            "serial",
            "first_word",
            "n_words",
            "span",
            "ranks",
            "posexplode(ranks) AS (position, rank)",
        )
        .join(
            F.broadcast(docs.sparkSession.createDataFrame(prefixes)), ["span", "rank"]
        )
        .filter("size(ranks) >= needed AND size(ranks) - position >= needed")
        # Deduplicate candidate pairs by verifying each only at its first shared prefix token.
        .filter("NOT arrays_overlap(ranks, slice(template, 1, template_position))")
        .withColumn("shared", F.expr("size(array_intersect(ranks, template))"))
        .filter("shared >= needed")
        .withColumn("containment", F.expr("shared / size(template)"))
        .groupBy("serial")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first_word, n_words, label, containment))) AS notices"
            )
        )
    )
    return scanned.join(notices, "serial", "left").selectExpr(
        "doc_id", "n_words", "phrases", "coalesce(notices, array()) AS notices"
    )


class _Template(NamedTuple):
    label: str
    tokens: np.ndarray
    needed: int
    span: int


class _Catalogue:
    """License templates and phrases, dictionary-encoded with a shared vocabulary."""

    def __init__(
        self,
        templates: list[tuple[str, str]],
        phrases: Mapping[str, str],
        threshold: Fraction,
    ):
        texts = pa.array([*(text for _, text in templates), *phrases], pa.string())
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        encoded = [
            words.codes[start:stop].astype(np.int64)
            for start, stop in pairwise(words.edges)
        ]
        self._vocabulary = words.vocabulary
        self._phrases = encoded[len(templates) :]
        self._phrase_labels = pa.array(list(phrases.values()), pa.string())
        bigrams = [
            sorted_distinct(codes[:-1] << 32 | codes[1:])
            for codes in encoded[: len(templates)]
        ]
        if not bigrams or not all(map(len, [*bigrams, *self._phrases])):
            raise ValueError(
                "There must be a template, two words in every template and one in every phrase"
            )
        self._pairs = sorted_distinct(np.concatenate(bigrams))
        n_paragraphs = np.diff(
            np.searchsorted(_paragraph_offsets(texts, words), words.edges)
        )
        spans = [
            2 ** (len(codes) * 5 // 4).bit_length() if n > 1 else 0
            for codes, n in zip(encoded, n_paragraphs)
        ]
        self._templates = [
            _Template(
                label,
                np.searchsorted(self._pairs, grams),
                ceil(threshold * len(grams)),
                span,
            )
            for (label, _), grams, span in zip(templates, bigrams, spans)
        ]

    def prefix_index(
        self, frequencies: Mapping[int, int]
    ) -> tuple[np.ndarray, pa.Table]:
        """Return token ranks by ascending frequency, and an index with one row per template prefix token."""
        rarest_first = np.argsort(
            [frequencies.get(token, 0) for token in range(len(self._pairs))],
            kind="stable",
        )
        ranks, rows = np.argsort(rarest_first), []
        for label, tokens, min_overlap, span in self._templates:
            fields = {
                "label": label,
                "template": sorted(ranks[tokens].tolist()),
                "needed": min_overlap,
                "span": span,
            }
            prefix = fields["template"][: len(tokens) - min_overlap + 1]
            rows += [
                {"rank": rank, "template_position": position, **fields}
                for position, rank in enumerate(prefix)
            ]
        return ranks, pa.Table.from_pylist(rows)

    def read(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        return struct_array(
            n_words=np.diff(words.edges),
            phrases=self._find_phrases(word_ids, words.edges),
            blocks=self._find_blocks(
                word_ids, words.edges, _paragraph_offsets(texts, words)
            ),
        )

    def _find_phrases(self, word_ids: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        matches = [np.empty(0, np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = _filter_starts_in_bounds(
                np.flatnonzero(word_ids == phrase[0]), len(phrase), text_offsets
            )
            for shift, code in enumerate(phrase):
                starts = starts[word_ids[starts + shift] == code]
            matches.append(starts << 32 | phrase_id)
        starts, phrase_ids = np.divmod(np.sort(np.concatenate(matches)), 2**32)
        return _group_matches_by_text(
            starts, text_offsets, label=self._phrase_labels.take(phrase_ids)
        )

    def _find_blocks(
        self,
        word_ids: np.ndarray,
        text_offsets: np.ndarray,
        paragraph_offsets: np.ndarray,
    ) -> pa.Array:
        hits = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigrams = word_ids[hits].astype(np.int64) << 32 | word_ids[hits + 1]
        tokens = pc.index_in(bigrams, pa.array(self._pairs)).fill_null(-1).to_numpy()
        hits = hits[tokens >= 0]
        tokens = tokens[tokens >= 0]

        # Keep every paragraph with a token for the frequency counts. Apply the length filter early to longer blocks.
        min_hits_by_span = {
            t.span: t.needed for t in sorted(self._templates, key=lambda t: -t.needed)
        } | {0: 1}
        blocks = []
        for span, min_hits in min_hits_by_span.items():
            start, stop = _blocks(text_offsets, paragraph_offsets, span)
            low, high = np.searchsorted(hits, [start, stop - 1])
            blocks.append(
                np.stack([start, stop, np.full(len(start), span), low, high])[
                    :, high - low >= min_hits
                ]
            )
        blocks = np.hstack(blocks)
        start, stop, span, low, high = blocks[:, np.argsort(blocks[0], kind="stable")]
        block_token_keys = (
            np.repeat(np.arange(len(start)), high - low) << 32
            | tokens[concat_ranges(low, high - low)]
        )
        block_ids, tokens = np.divmod(sorted_distinct(block_token_keys), 2**32)
        token_lists = list_array(
            tokens, np.searchsorted(block_ids, np.arange(len(start) + 1))
        )
        return _group_matches_by_text(
            start, text_offsets, n_words=stop - start, span=span, tokens=token_lists
        )


def _blocks(
    text_offsets: np.ndarray, paragraph_offsets: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop word offsets of the distinct blocks for templates with this span."""
    if not span:
        return paragraph_offsets[:-1], paragraph_offsets[1:]
    n_windows = -(-np.diff(text_offsets) // span)
    window_starts = np.repeat(text_offsets[:-1], n_windows) + span * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    window_stops = np.minimum(
        window_starts + 2 * span, np.repeat(text_offsets[1:], n_windows)
    )
    start = paragraph_offsets[
        np.searchsorted(paragraph_offsets, window_starts, "right") - 1
    ]
    stop = paragraph_offsets[np.searchsorted(paragraph_offsets, window_stops)]
    is_new = np.diff(start + stop, prepend=-1) > 0
    return start[is_new], stop[is_new]


def _paragraph_offsets(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return paragraph boundaries as word offsets, splitting at each text and at two or more newlines between words."""
    next_word = np.searchsorted(
        words.byte_starts, np.flatnonzero(text_bytes(texts)[0] == ord("\n"))
    )
    return sorted_distinct(
        np.append(words.edges, next_word[1:][np.diff(next_word) == 0])
    )


def _filter_starts_in_bounds(
    starts: np.ndarray, length: int, offsets: np.ndarray
) -> np.ndarray:
    """Keep the start positions where ``length`` words fit without crossing a boundary in ``offsets``."""
    return starts[starts + length <= offsets[np.searchsorted(offsets, starts, "right")]]


def _group_matches_by_text(
    starts: np.ndarray, text_offsets: np.ndarray, **fields: pa.Array | np.ndarray
) -> pa.Array:
    """Group matches by text, with ``first_word`` relative to the start of that text. ``starts`` must be sorted."""
    first_word = (
        starts - text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
    )
    return list_array(
        struct_array(first_word=first_word, **fields),
        np.searchsorted(starts, text_offsets),
    )
