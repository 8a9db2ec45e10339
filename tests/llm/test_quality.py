import random
from collections import Counter

from airledger.llm.quality import (
    POLICIES,
    RULES,
    STRICT,
    Policy,
    compute_ablations,
    apply_policy,
    build_metrics_table,
    filter_by_policy,
)
from airledger.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, to_tuples

RNG = random.Random(7)
CLEAN_TEXT = generate_prose(RNG, 120)

# Synthetic test data: each text is constructed to fail the corresponding rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_prose(RNG, 9),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT[:120]}",
    "many_symbols": CLEAN_TEXT.replace(" ", " | "),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 4,
    "odd_word_length": " ".join(word * 6 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "shouting": CLEAN_TEXT.upper(),
    "tiny_vocabulary": " ".join(RNG.choices(CLEAN_TEXT.split()[:9], k=100)),
    "garbled": CLEAN_TEXT.replace("e", "\ufffd"),
    "short": generate_prose(RNG, 30),
    "mostly_bullets": "\n".join(f"• {generate_prose(RNG, 12)}" for _ in range(10)),
    "trailing_off": "\n".join(f"{generate_prose(RNG, 12)}... " for _ in range(10)),
}


def decode_failed_rules(bitmask):
    return {rule for bit, rule in enumerate(RULES) if bitmask >> bit & 1}


def test_each_rule_sets_its_own_bit(spark):
    assert list(FAILING_TEXT_BY_RULE) == list(RULES)
    bitmasks = dict(
        to_tuples(
            build_metrics_table(
                documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT])
            ),
            "doc_id",
            "failed_rules",
        )
    )
    assert [
        rule
        for doc_id, rule in enumerate(FAILING_TEXT_BY_RULE)
        if rule not in decode_failed_rules(bitmasks[doc_id])
    ] == []
    assert bitmasks[len(FAILING_TEXT_BY_RULE)] == 0


def test_repeated_phrases_rule_counts_overlaps_once_and_allows_20_percent(spark):
    template = "a b c d e {} a b c d e"
    texts = [
        "a " * 5,
        "a " * 6,
        *(
            template.format(" ".join(map(str, range(filler_count))))
            for filler_count in (39, 40)
        ),
    ]
    rows = sorted(
        to_tuples(
            build_metrics_table(documents(spark, texts)),
            "doc_id",
            "n_repeat_words",
            "failed_rules",
        )
    )
    assert [
        (n, "repeated_phrases" in decode_failed_rules(bitmask))
        for _, n, bitmask in rows
    ] == [
        (0, False),
        (6, True),
        (10, True),
        (10, False),
    ]


def test_ablations_from_stored_metrics_match_toggling_each_rule(spark, tmp_path):
    build_metrics_table(
        documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT, CLEAN_TEXT, None])
    ).write.parquet(str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    doc_metrics = [
        (decode_failed_rules(bitmask), n)
        for bitmask, n in to_tuples(metrics_df, "failed_rules", "n_words")
    ]
    expected = []
    for version, rules in POLICIES:
        for rule in RULES:
            toggled_word_counts = [
                n for failures, n in doc_metrics if not failures & (set(rules) ^ {rule})
            ]
            n_failed = sum(rule in failures for failures, _ in doc_metrics)
            n_retained = sum(failures.isdisjoint(rules) for failures, _ in doc_metrics)
            expected.append(
                (
                    version,
                    rule,
                    rule in rules,
                    n_failed,
                    n_retained,
                    len(toggled_word_counts),
                    sum(toggled_word_counts),
                )
            )
    assert to_multiset(compute_ablations(metrics_df)) == Counter(expected)
    assert apply_policy(metrics_df, STRICT).filter("kept").count() == 2
    assert (
        apply_policy(metrics_df, Policy("quiet", ("shouting",)))
        .filter("NOT kept")
        .count()
        == 1
    )


def test_filter_preserves_passing_rows_without_shuffle_or_python_udf(spark):
    docs = add_conflicting_columns(
        documents(
            spark, [CLEAN_TEXT, CLEAN_TEXT, *EDGE_CASE_TEXTS[:9], EDGE_CASE_TEXTS[-1]]
        ),
        "kept",
        "n_words",
    )
    filtered_df = filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(to_tuples(filtered_df, "doc_id", "kept")) == [
        (0, "mine"),
        (1, "mine"),
        (11, "mine"),
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_standard_policy_agrees_with_labels(spark, medium_dir):
    labelled_df = quality_verdicts(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
