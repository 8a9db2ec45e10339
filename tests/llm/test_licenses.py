import random
import re
import textwrap
from fractions import Fraction
from itertools import count, groupby, pairwise

import pytest

from airledger.llm.license_templates import NOTICES, PHRASES, TEMPLATES
from airledger.llm.licenses import scan_licenses
from airledger.llm.queries import license_labels
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    make_document_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, make_df, to_tuples


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def split_words_and_paragraphs(text):
    """Return the words in ``text`` and the (start, stop) word offsets of each paragraph."""
    words, bounds = [], []
    for has_words, lines in groupby(map(words_of, (text or "").split("\n")), bool):
        paragraph_words = [word for line in lines for word in line]
        bounds += [(len(words), len(words) + len(paragraph_words))] * has_words
        words += paragraph_words
    return words, bounds


def find_template_blocks(template, words, paragraphs):
    if len(split_words_and_paragraphs(template)[1]) == 1:
        return paragraphs
    stride = next(
        2**power for power in count() if 2**power > len(words_of(template)) * 5 // 4
    )
    windows = (
        [
            bounds
            for bounds in paragraphs
            if start < bounds[1] and bounds[0] < start + 2 * stride
        ]
        for start in range(0, len(words), stride)
    )
    return {(window[0][0], window[-1][1]) for window in windows}


def find_notices_brute_force(text, threshold):
    notices, (words, paragraphs) = [], split_words_and_paragraphs(text)
    for label, template in TEMPLATES:
        bigrams = set(pairwise(words_of(template)))
        for start, stop in find_template_blocks(template, words, paragraphs):
            if (
                containment := Fraction(
                    len(bigrams.intersection(pairwise(words[start:stop]))), len(bigrams)
                )
            ) >= threshold:
                notices.append((start, stop - start, label, float(containment)))
    return sorted(notices)


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(17, 20), Fraction(1)])
def test_filters_do_not_drop_matching_blocks(spark, threshold):
    rng = random.Random(9)

    def generate_paragraph():
        # Deliberately corrupt the notice with random edits.
        notice = apply_random_edits(rng, rng.choice(TEMPLATES)[1], rng.randint(0, 5))
        return "\n * ".join(
            textwrap.wrap(f"{generate_prose(rng, rng.randint(0, 9))} {notice}", 50)
        )

    texts = [
        rng.choice(["\n\n", "\n *\r\n", "\n"]).join(
            generate_paragraph() for _ in range(3)
        )
        for _ in range(150)
    ] + EDGE_CASE_TEXTS
    scanned_df = scan_licenses(documents(spark, texts), threshold=float(threshold))
    actual = dict(scanned_df.select("doc_id", "notices").collect())
    assert actual == {
        doc_id: find_notices_brute_force(text, threshold)
        for doc_id, text in enumerate(texts)
    }
    assert sum(map(len, actual.values())) > 50


def test_detects_verbatim_wrapped_and_edited_notices_at_any_offset(spark):
    rng, cases = random.Random(21), []
    for label, notice in NOTICES.items():
        # Deliberately corrupt a copy of the notice with random edits.
        edited = "\n\n".join(
            apply_random_edits(rng, paragraph, 1) for paragraph in notice.split("\n\n")
        )
        for variant in (notice, "\n#\n# ".join(textwrap.wrap(notice, 60)), edited):
            cases.append(
                (
                    label,
                    f"{generate_prose(rng, rng.randrange(700))}\n\n{variant}\n\n{generate_prose(rng, 300)}",
                )
            )
    labels, texts = zip(*cases)
    actual = dict(
        scan_licenses(documents(spark, texts)).select("doc_id", "notices").collect()
    )
    assert actual == {
        doc_id: find_notices_brute_force(text, Fraction(17, 20))
        for doc_id, text in enumerate(texts)
    }
    assert all(
        expected_label in {hit.label for hit in actual[doc_id]}
        for doc_id, expected_label in enumerate(labels)
        if "\n\n" in NOTICES[expected_label]
    )


def test_phrase_search_matches_brute_force(spark, tmp_path):
    rng, expected = random.Random(22), []
    fragments = [
        "CC",
        "by",
        "cc-by",
        "all rights",
        "Reserved",
        "general",
        "public\n\nlicense",
        "é",
        "by2",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=20)) for _ in range(100)),
    ]
    for doc_id, words in enumerate(words_of(text or "") for text in texts):
        phrases = [(words_of(phrase), label) for phrase, label in PHRASES.items()]
        hits = {
            i: label
            for i in range(len(words))
            for phrase_words, label in phrases
            if words[i : i + len(phrase_words)] == phrase_words
        }
        hit_bounds = min(hits, default=None), max(hits, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                *hit_bounds,
                ",".join(sorted(set(hits.values()))),
            )
        )
    assert (
        sorted(
            row[:6]
            for row in to_tuples(
                license_labels(spark, write_corpus(tmp_path, make_document_rows(texts)))
            )
        )
        == expected
    )


def test_short_notices_get_exact_license_labels(spark, tmp_path):
    expected = {
        "Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by,cc-by-nc", 1.0),
        "Under the GNU General Public License, version 3.": ("gpl", "gpl,gpl-3.0", 1.0),
        "Released under the MIT License. All rights reserved.": (
            "reserved",
            "mit,reserved",
            1.0,
        ),
        "// SPDX-License-Identifier: Apache-2.0": ("", "apache-2.0", 1.0),
        "CC BY-NC-SA 4.0 or CC BY-NC-ND 4.0": (
            "cc-by",
            "cc-by,cc-by-nc,cc-by-nc-nd,cc-by-nc-sa",
            1.0,
        ),
        "MIT License\n\nCopyright": ("", "mit", 1.0),
        "SPDX-License-Identifier: LGPL-2.1-or-later": ("", "lgpl-2.1", 1.0),
        "SPDX-License-Identifier: AGPL-3.0-only\n\nSPDX-License-Identifier: MPL-2.0": (
            "",
            "agpl-3.0,mpl-2.0",
            1.0,
        ),
        "The license that MIT gave the general public, version 2.": ("", "", 0.0),
    }
    labels_df = license_labels(
        spark, write_corpus(tmp_path, make_document_rows(expected))
    ).orderBy("doc_id")
    assert to_tuples(labels_df, "base_labels", "labels", "score") == list(
        expected.values()
    )


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    pairs = [
        (None, "the MIT license"),
        (None, "none"),
        (1, "CC0 1.0"),
        (1, "CC0 1.0"),
        (1, None),
    ]
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*pair, None, None, None) for pair in pairs]),
        "notices",
        "label",
    )
    assert to_multiset(scan_licenses(docs), "doc_id", "notices.label") == {
        (None, ("mit",)): 1,
        (None, ()): 1,
        (1, ("cc0-1.0",)): 2,
        (1, ()): 1,
    }
