"""Secret detection tests. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import char_network, queries
from starmart.llm.char_network import Classifier, Example, Network, Snippet, fit
from starmart.llm.secret_examples import generate_synthetic_lines
from starmart.llm.secret_scans import (
    find_secrets,
    redact_secrets,
    scan,
    train_default_classifier,
    train_classifier,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, read_docs, write_documents

# Simple patterns for the secret types that are always reported: (regex, capture group, minimum group length).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


@pytest.fixture(scope="module")
def classifier() -> Classifier:
    return train_default_classifier()


def find_reference_spans(text: str) -> list[str]:
    spans = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, (regex, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return [label for _, label in sorted(spans, key=lambda span: span[0])]


def generate_examples(count: int, seed: int) -> list[Example]:
    return [
        Example(
            Snippet(text[:start][-28:], text[start:end], text[end:][:12]), is_secret
        )
        for text, start, end, is_secret in generate_synthetic_lines(count, seed)
    ]


def test_gradients_match_finite_differences():
    network = Network(np.random.default_rng(1))
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    snippets = [Snippet("key=", "q7Zp1", " and"), Snippet("", "word", "é")]
    labels = np.array([1.0, 0.0])
    for name, gradient in network.gradients(
        [snippet.symbols() for snippet in snippets], labels
    ).items():
        step = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
        losses = []
        for delta in (step, -step):
            network.weights[name] += delta
            losses.append(
                np.logaddexp(0, (1 - 2 * labels) * network.logits(snippets)).mean()
            )
        assert losses[0] - losses[1] == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_long_candidate_score_is_independent_of_frame_size(classifier, monkeypatch):
    snippets = [
        Snippet("token=", "a" * 700 + "Zq83kLp0" * 40, ""),
        Snippet("", "short", ""),
    ]
    framed_logits = classifier.network.logits(snippets)
    monkeypatch.setattr(char_network, "FRAME", 10_000)
    assert framed_logits == pytest.approx(classifier.network.logits(snippets), abs=1e-3)


def test_classifier_is_accurate_and_calibrated_on_holdout_data(classifier):
    assert classifier.recall > 0.97 and classifier.precision > 0.97
    holdout = generate_examples(2000, seed=7)
    scores = classifier.probabilities([example.snippet for example in holdout])
    assert np.mean((scores - [example.is_secret for example in holdout]) ** 2) < 0.03


def test_lowers_threshold_to_maintain_recall_with_noisy_labels():
    rng = random.Random(1)
    noisy_examples = [
        Example(ex.snippet, ex.is_secret or rng.random() < 0.2)
        for ex in generate_examples(2500, seed=1)
    ]
    model = fit(noisy_examples, min_recall=0.97, epochs=3)
    assert model.threshold < 0.5 and model.recall > 0.93


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("use ghp_x7Kq2LmZ09aBv4TnWc81YdRs5HuJe3PfGo6i to log in", ["generated"]),
        ("db_pwd = 'Vq8#tLz2!kR9'", ["credential"]),
        ("see postgres://admin:h7Gk2Pq9ZxW4@db.example.com/", ["credential"]),
        ("request_id: 3f2a9c1e-77b4-4d0a-9e55-1c2b3a4d5e6f", []),
        ("password = ${DB_PASSWORD}", []),
        ("read docs/release-notes/version-12/index first", []),
        ("token = your_token_goes_here", ["assign"]),
    ],
)
def test_classifier_adds_spans_without_dropping_base_spans(classifier, text, kinds):
    assert [
        span["kind"] for span in scan(pa.array([text]), classifier)[0].as_py()
    ] == kinds


def test_training_samples_at_most_max_examples(spark):
    rows = [
        *generate_synthetic_lines(2000, seed=3),
        (None, 0, 5, True),
        ("text", 2, 2, False),
        ("text", 0, 3, None),
    ]
    findings_df = spark.createDataFrame(
        rows, "text string, start int, end int, is_secret boolean"
    )
    assert train_classifier(findings_df, max_examples=1500).precision > 0.85
    with pytest.raises(ValueError, match="Too few"):
        train_classifier(findings_df, max_examples=3)


def test_base_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "a",
        ".",
    ]
    docs = [
        *read_docs(sample_dir),
        *((-n, "".join(rng.choices(fragments, k=30))) for n in range(1, 1500)),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in queries.secret_spans(
            spark, write_documents(tmp_path, docs)
        ).collect()
    }
    for doc_id, text in docs:
        row, spans = rows_by_id[doc_id], find_reference_spans(text)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_PATTERNS
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_PATTERNS
        ] == spans


def test_redacts_secrets_and_preserves_edge_case_rows(spark, classifier):
    docs_df = create_docs_df(
        spark, [*EDGE_CASE_DOCS, (1, "é token=0123456789abcdef0123 end")]
    )
    counts_df = find_secrets(docs_df, classifier).selectExpr("doc_id", "size(findings)")
    assert_same_rows(
        counts_df.collect(), [*((doc_id, 0) for doc_id, _ in EDGE_CASE_DOCS), (1, 2)]
    )
    redacted_df = redact_secrets(docs_df, classifier)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text").collect(),
        [*EDGE_CASE_DOCS, (1, "é [ASSIGN] end")],
    )


def test_empty_input_returns_no_findings(spark, classifier):
    assert find_secrets(create_docs_df(spark, []), classifier).collect() == []
