"""Pipeline tests on a synthetic corpus with injected toxic, low-quality and duplicate documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from airledger.llm.queries import read_table
from airledger.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    make_document_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, make_df, to_tuples

CLEAN = range(150)
TOXIC = range(150, 200)
SPOILED = range(200, 215)
COPIES = range(215, 235)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(18)
    clean = [generate_prose(rng, rng.randint(150, 300)) for _ in CLEAN]
    toxic = [f"{generate_prose(rng, 90)} grubza snorxo grubzi" for _ in TOXIC]
    low_quality = [
        *EDGE_CASE_TEXTS[:9],
        *(generate_prose(rng, 90).upper() for _ in range(3)),
    ]
    low_quality += [f"{generate_prose(rng, 9)} " * 9 for _ in range(3)]
    duplicates = [apply_random_edits(rng, clean[i], i % 2) for i in range(len(COPIES))]
    rows = make_document_rows([*clean, *toxic, *low_quality, *duplicates])
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(20, 190)]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows + rows[:5], labels)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = add_conflicting_columns(
        read_table(spark, folder, "documents"),
        "score",
        "kept",
        "taken",
        "n_words",
        "ids",
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    _, non_toxic_df, quality_filtered_df, deduplicated_df, mixed_df, encoded_df = (
        outputs
    )
    assert all(output.columns == docs.columns for output in outputs[:-1])
    assert {doc_id for (doc_id,) in to_tuples(non_toxic_df, "doc_id")} == {
        *CLEAN,
        *SPOILED,
        *COPIES,
    }
    assert {doc_id for (doc_id,) in to_tuples(quality_filtered_df, "doc_id")} == {
        *CLEAN,
        *COPIES,
    }
    assert sorted(doc_id for (doc_id,) in to_tuples(deduplicated_df, "doc_id")) == list(
        CLEAN
    )

    word_counts = Counter()
    for source, text, n_chars in to_tuples(mixed_df, "source", "text", "n_chars"):
        assert n_chars == len(text)
        word_counts[source] += len(text.split())
    assert [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], 0.02)
    assert to_multiset(encoded_df, "doc_id") == to_multiset(mixed_df, "doc_id")
    assert to_multiset(
        corpus_pipeline.run(spark, folder), "doc_id", "ids"
    ) == to_multiset(encoded_df, "doc_id", "ids")


@pytest.mark.parametrize(
    "stage, keeps_empty",
    [
        (stage, name not in ("quality_rules", "source_mixing"))
        for name, stage in corpus_pipeline.STAGES
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(
    spark, folder, stage, keeps_empty
):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        make_document_rows(
            [None, "", " \n", generate_prose(random.Random(23), 60_000)], [None]
        ),
    )
    retained_ids = sorted(
        doc_id
        for (doc_id,) in to_tuples(materialize(stage(spark, docs, folder)), "doc_id")
    )
    assert retained_ids == ([0, 1, 2, 3] if keeps_empty else [3])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
