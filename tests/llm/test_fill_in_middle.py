import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from airledger.llm.fill_in_middle import (
    CODE_POINTS,
    GRAPHEMES,
    LINES,
    WINDOW_CHARS,
    WORDS,
    SentinelTokens,
    fill_in_middle,
    restore_text,
    unit_end_offsets,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    make_document_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df, to_tuples

MARKER_LIKE_TEXTS = ["<P", "S><M", "<<<>>>", "a<P>b", "<S>", "x<M>"] * 10


def build_expected_example(doc_id, text, unit):
    text = text or ""
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    units = regex.findall(unit, text)
    hash_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or regex.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if hash_values[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("unit", [CODE_POINTS, GRAPHEMES, WORDS, LINES])
def test_examples_match_reference_and_round_trip(spark, unit):
    long_text = "é😀 line\n" * (WINDOW_CHARS // 7)
    rows = [
        *make_document_rows(
            [*EDGE_CASE_TEXTS, *MARKER_LIKE_TEXTS, *generate_fuzz_texts(300), long_text]
        ),
        (None, "no id", None, None, None),
    ]
    rows += rows[:20]
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "n", "form", "first"
    )
    examples_df = fill_in_middle(docs, unit).withColumn(
        "restored", restore_text(F.col("output"), F.col("form"))
    )
    actual = to_tuples(
        examples_df,
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        "restored",
        "first",
    )
    assert actual == [
        (*build_expected_example(*row[:2], unit), row[1] or "", "mine") for row in rows
    ]
    assert {row[1] for row in actual} == {"plain", "psm", "spm"} and actual[-22][
        1
    ] != "plain"
    assert examples_df.columns[: len(docs.columns)] == docs.columns


@pytest.mark.parametrize("unit", [CODE_POINTS, GRAPHEMES, WORDS, LINES])
def test_unit_offsets_are_independent_of_window_size(unit):
    pattern = regex.compile(f"({unit})*")
    for text in [*generate_fuzz_texts(300), "🇩🇪🇫🇷🇮🇹🇪🇸 👩‍👩‍👧 é̂\r\n" * 3]:
        expected = [match.end() for match in regex.finditer(unit, text)]
        assert all(
            list(unit_end_offsets(pattern, text, window)) == expected
            for window in (1, 2, 5, 1000)
        )


def test_rates_seed_and_markers_are_configurable(spark):
    docs = documents(spark, ["some <P> text here"] * 200)
    markers = SentinelTokens("<|pre|>", "<|suf|>", "<|mid|>")
    examples_df = fill_in_middle(docs, percent=100, spm_percent=100, markers=markers)
    restored_df = examples_df.select(
        "form", restore_text(F.col("output"), F.col("form"), markers)
    )
    assert to_multiset(restored_df) == {("spm", "some <P> text here"): 200}
    assert to_multiset(
        fill_in_middle(docs, percent=100, spm_percent=100, seed=2, markers=markers)
    ) != to_multiset(examples_df)
    assert to_multiset(fill_in_middle(docs, percent=0, markers=markers), "form") == {
        ("plain",): 200
    }
    for overlapping in (
        SentinelTokens("##", "<S>", "<M>"),
        SentinelTokens("<P>", "<P>", "<M>"),
        SentinelTokens("ab", "bc", "d"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            fill_in_middle(docs, markers=overlapping)
