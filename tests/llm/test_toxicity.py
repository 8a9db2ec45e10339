"""Tests for the toxicity classifier. All toxic words are built from synthetic stems and suffixes."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from math import asinh, exp, log
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm import evidence, kneser_ney
from airledger.llm.kneser_ney import (
    ORDER,
    Smoothing,
    estimate_likelihood_ratios,
    word_ngrams,
    with_word_ratios,
)
from airledger.llm.queries import is_held_out, read_table, toxicity_scores
from airledger.llm.toxicity import fit_toxicity, filter_non_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_document_rows,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, make_df, to_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def extract_char_ngrams(word, order=ORDER):
    padded = bytes(order - 1) + word.encode() + bytes(1)
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def probability(ngram, counts, discount, vocabulary):
    """Compute the reference interpolated Kneser-Ney probability. ``vocabulary`` holds both classes' n-grams."""
    continuation_counts = Counter(other[1:] for other in vocabulary)
    backoff_prob = (
        probability(ngram[1:], continuation_counts, 0.75, continuation_counts)
        if ngram[1:]
        else 1 / 256
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0)
        + sum(min(count, discount) for count in context_counts) * backoff_prob
    ) / sum(context_counts)


def test_likelihood_ratios_match_kneser_ney_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_GROUP_GRAMS", 5)
    words_by_class = [
        "banana band band bandage a é nab".split() * 2 + ["once"],
        "bandit bandit bandit banana bar".split(),
    ]
    counts_by_class = [
        Counter(ngram for word in words for ngram in extract_char_ngrams(word))
        for words in words_by_class
    ]
    vocabulary = sorted(counts_by_class[0] + counts_by_class[1])
    rows = [
        (int.from_bytes(ngram), *(counts[ngram] for counts in counts_by_class))
        for ngram in vocabulary
    ]
    counts_df = make_df(spark, "gram bigint, ordinary bigint, toxic bigint", rows)
    ratios = estimate_likelihood_ratios(
        counts_df, [(F.col("ordinary"), F.col("toxic"))], [Smoothing(ORDER, 1.5)]
    )
    words = ["bandit", "banana", "bandwagon", "once", "é", "zzzzzzzzzzzz"]
    assert word_ngrams(pa.array(words))[0].tolist() == [
        int.from_bytes(ngram) for word in words for ngram in extract_char_ngrams(word)
    ]
    words_df = documents(spark, words).selectExpr("binary(text) AS word")
    actual = dict(
        to_tuples(
            with_word_ratios(words_df, ratios).selectExpr("string(word)", "ratio_0")
        )
    )
    for word in words:
        non_toxic_log_prob, toxic_log_prob = (
            sum(
                log(probability(ngram, counts, 1.5, vocabulary))
                for ngram in extract_char_ngrams(word)
            )
            for counts in counts_by_class
        )
        assert actual[word] == pytest.approx(
            toxic_log_prob - non_toxic_log_prob, abs=1e-5
        )
    context = extract_char_ngrams("band")[-1][:-1]
    assert sum(
        probability(context + bytes([byte]), counts_by_class[1], 1.5, vocabulary)
        for byte in range(256)
    ) == pytest.approx(1)


def generate_labelled_texts(rng, count, suffixes):
    def generate_toxic_words():
        return " ".join(
            rng.choice(["grubz", "Snorx", "KRÄX"]) + rng.choice(suffixes)
            for _ in range(3)
        )

    return [
        f"{generate_prose(rng, 80)} {generate_toxic_words() if i % 5 == 0 else ''}"
        for i in range(count)
    ]


ENDINGS = [consonant + vowel for consonant in "abcdfgklmnoprtu" for vowel in "aou"]
TRAINING_TEXTS = [
    *generate_labelled_texts(random.Random(11), 300, ENDINGS),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TRAINING_TEXTS)
    labels = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 300)) for doc_id in range(320)
    ] * 2 + [(None, 1), (1, None)]
    return fit_toxicity(
        add_conflicting_columns(docs, "toxic", "fold"),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        "".join(char.lower()[0] for char in text or ""),
    )


def build_char_ngram_model(counts, discount, vocabulary):
    """Return a cached equivalent of ``probability`` that takes only the n-gram, with counts pre-grouped by context."""
    continuation_counts = Counter(ngram[1:] for ngram in vocabulary)
    counts_by_context = defaultdict(list)
    backoff_model = (
        build_char_ngram_model(continuation_counts, 0.75, continuation_counts)
        if b"" not in continuation_counts
        else lambda _: 1 / 256
    )
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    @cache
    def compute_probability(ngram):
        context_counts = counts_by_context[ngram[:-1]]
        backoff_prob = backoff_model(ngram[1:])
        discounted_mass = sum(min(count, discount) for count in context_counts)
        return (
            (max(counts[ngram] - discount, 0) + discounted_mass * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return compute_probability


def test_scores_match_word_level_python_reference(spark, model):
    (order, discount), (scale, slope, intercept) = model.smoothing, model.calibration
    counts_by_class = [Counter(), Counter()]
    for text, toxic in {
        (text or "", doc_id % 5 == 0 and doc_id < 300)
        for doc_id, text in enumerate(TRAINING_TEXTS)
    }:
        counts_by_class[toxic].update(
            ngram
            for word in set(extract_words(text))
            for ngram in extract_char_ngrams(word, order)
        )
    non_toxic, toxic = (
        build_char_ngram_model(
            counts, discount, counts_by_class[0] + counts_by_class[1]
        )
        for counts in counts_by_class
    )

    def score_text(text):
        log_ratios = [
            sum(
                log(toxic(ngram) / non_toxic(ngram))
                for ngram in extract_char_ngrams(word, order)
            )
            for word in extract_words(text)
        ]
        total = sum(
            log(1 - model.rate + model.rate * exp(max(min(log_ratio, 30), -30)))
            for log_ratio in log_ratios
        )
        return 1 / (
            1 + exp(-slope * asinh(total / (len(log_ratios) + 50) / scale) - intercept)
        )

    texts = [
        *generate_labelled_texts(random.Random(19), 30, ["ka", "ish"]),
        *EDGE_CASE_TEXTS,
    ]
    actual = dict(
        to_tuples(score_toxicity(documents(spark, texts), model), "doc_id", "score")
    )
    assert actual == pytest.approx(dict(enumerate(map(score_text, texts))), abs=1e-5)


def test_detects_unseen_variants_of_toxic_words(spark, model):
    docs = add_conflicting_columns(
        documents(
            spark, generate_labelled_texts(random.Random(12), 100, ["ish", "ens"])
        ),
        "score",
        "predicted",
    )
    non_toxic_df = filter_non_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert sorted(to_tuples(non_toxic_df, "doc_id", "score")) == [
        (doc_id, "mine") for doc_id in range(100) if doc_id % 5
    ]


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_prose(random.Random(13), 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {' '.join(f'grubz{n}' for n in range(120))}",
    ]
    rows = sorted(
        to_tuples(
            score_toxicity(documents(spark, texts), model),
            "doc_id",
            "score",
            "predicted",
        )
    )
    assert all(0 <= score <= 1 for _, score, _ in rows)
    assert [predicted for *_, predicted in rows] == [0] * (len(texts) - 1) + [1]


@pytest.mark.parametrize("length", [20_000, 200_000])
def test_detects_recurring_toxic_words_in_long_texts(spark, model, length):
    rng = random.Random(15)
    passages = [generate_prose(rng, 80) for _ in range(length // 80)]
    toxic_passages = [f"{passage} grubzka Snorxdo KRÄXmu" for passage in passages]
    docs = documents(
        spark, [toxic_passages[0], " ".join(toxic_passages), " ".join(passages)]
    )
    _, scores, predicted = zip(
        *sorted(to_tuples(score_toxicity(docs, model), "doc_id", "score", "predicted"))
    )
    assert predicted == (1, 1, 0), scores
    assert scores[1] >= scores[0]


def test_learns_rare_toxic_words_among_a_million_more_frequent_ngrams(spark):
    # Synthetic filler: each random string appears in six texts, while each toxic word appears in only five.
    rng = random.Random(16)
    fillers = ["".join(rng.choices(ascii_lowercase, k=101_000)) for _ in range(10)]
    assert len(set(word_ngrams(pa.array(fillers))[0].tolist())) > 1_000_000
    toxic_words = [
        generate_prose(rng, 1) + "".join(rng.choices(ascii_lowercase, k=8))
        for _ in range(60)
    ]
    toxic_texts = [
        " ".join([generate_prose(rng, 80), *(toxic_words * 2)[i : i + 5]])
        for i in range(60)
    ]
    clean_texts = [
        f"{generate_prose(rng, 80)} {filler}" for filler in fillers * 6 + [""] * 180
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 60)) for doc_id in range(300)]
    )
    model = fit_toxicity(documents(spark, [*toxic_texts, *clean_texts]), labels_df)
    text = generate_prose(rng, 80)
    docs = documents(spark, [text, " ".join([text, *toxic_words[::12]])])
    rows = sorted(
        to_tuples(score_toxicity(docs, model), "doc_id", "score", "predicted")
    )
    assert [predicted for *_, predicted in rows] == [0, 1], rows


@pytest.mark.parametrize("entries", [0, 1000])
def test_join_and_broadcast_lookups_produce_same_scores(
    spark, model, monkeypatch, entries
):
    texts = [
        *generate_labelled_texts(random.Random(17), 20, ["ka", "ish"]),
        *EDGE_CASE_TEXTS,
    ] * 2
    docs = documents(spark, texts)
    expected = dict(to_tuples(score_toxicity(docs, model), "doc_id", "score"))
    monkeypatch.setattr(evidence, "_BROADCAST_ENTRIES", entries)
    monkeypatch.setattr(kneser_ney, "_GROUP_BYTES", 2000)
    rows = to_tuples(score_toxicity(docs, model), "doc_id", "score")
    assert len(rows) == len(texts)
    assert dict(rows) == pytest.approx(expected)


@pytest.mark.parametrize("labels", [[], [(4, 1), (6, 1)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert set(to_tuples(scored_df, "score", "predicted")) == {(0.5, 0)}


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows = make_document_rows(generate_labelled_texts(random.Random(14), 90, "aeiou"))
    held_out = dict(
        to_tuples(spark.range(90).toDF("doc_id").select("doc_id", is_held_out()))
    )

    def compute_scores(is_flipped):
        labels = [
            (doc_id, int((doc_id % 5 == 0) != (is_flipped and held_out[doc_id])))
            for doc_id in range(90)
        ]
        return to_multiset(
            toxicity_scores(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
            )
        )

    assert compute_scores(is_flipped=True) == compute_scores(is_flipped=False)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(scored_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
