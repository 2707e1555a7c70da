from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm import queries
from starmart.llm.quality_rules import (
    RULE_BITS,
    MINIMAL,
    STANDARD,
    Policy,
    compute_ablations,
    apply_policy,
    filter_by_policy,
    evaluate_rules,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, prose, read_docs, words

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Crafted texts, each paired with the standard policy rules it is expected to fail.
RULE_CASES = [
    (prose(50, 1), []),
    (prose(49, 1), ["too_short"]),
    (f"{prose(25, 2)} {prose(50, 3)} {prose(25, 2)}", []),
    (f"{prose(25, 2)} {prose(49, 3)} {prose(25, 2)}", ["repeated_phrases"]),
    (" | ".join(words(60, 4)), ["symbols"]),
    (prose(60, 5).upper(), ["shouting"]),
    (" ".join(map(str, range(1000, 1060))), ["few_letters"]),
    (" ".join(word * 9 for word in words(60, 6)), ["word_length"]),
    (prose(90, 7) + "\nmenu" * 5, ["repeated_lines"]),
    (prose(9, 8).upper(), ["too_short", "shouting"]),
]


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    data = (text or "").encode()
    tokens = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(rb"[#*$%&|<>]", data))
    return (
        doc_id,
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture
def ledger(spark):
    return evaluate_rules(
        create_docs_df(spark, enumerate(text for text, _ in RULE_CASES))
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "😀", "#", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    docs = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(200)),
        *EDGE_CASE_DOCS,
        (200, "a " * 5000),
    ]
    assert_same_rows(
        evaluate_rules(create_docs_df(spark, docs)).select(*METRIC_COLUMNS).collect(),
        [compute_expected_metrics(*doc) for doc in docs],
    )


def test_each_rule_rejects_expected_texts(ledger):
    rows = apply_policy(ledger).orderBy("doc_id").collect()
    assert [(row.kept, row.reasons) for row in rows] == [
        (not reasons, reasons) for _, reasons in RULE_CASES
    ]


def test_ablation_predicts_row_count_without_each_rule(ledger):
    rows = compute_ablations(ledger, [MINIMAL, STANDARD]).collect()
    assert len(rows) == len(MINIMAL.rules) + len(STANDARD.rules)
    for row in rows:
        other_rules = set(
            (MINIMAL if row.policy == MINIMAL.version else STANDARD).rules
        ) - {row.rule}
        assert row.n_kept + row.n_regained == sum(
            not other_rules.intersection(reasons) for _, reasons in RULE_CASES
        )
        assert row.n_failed == sum(row.rule in reasons for _, reasons in RULE_CASES)
    assert [
        (row.fails_with, row.implies) for row in rows if row.rule == "shouting"
    ] == [(RULE_BITS["too_short"], 0)]


def test_filter_preserves_schema_without_python_udfs_or_joins(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    filtered_df = filter_by_policy(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id").collect(), zip([None, 9005, 9006, 9006, 9008])
    )
    assert not re.search(
        "Python|Arrow|Join", filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rule_results(spark):
    results_df = evaluate_rules(create_docs_df(spark, []))
    assert (
        apply_policy(results_df).collect()
        == compute_ablations(results_df).collect()
        == []
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_dull"):
        Policy("draft", ("too_dull",))


def test_sample_results_match_reference_metrics_and_quality_labels(spark, sample_dir):
    results_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        results_df.select(*METRIC_COLUMNS).collect(),
        [compute_expected_metrics(*doc) for doc in read_docs(sample_dir)],
    )
    labelled_df = results_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
