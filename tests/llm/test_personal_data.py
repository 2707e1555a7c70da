"""PII detection tests. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.personal_data import find_personal_data, redact_personal_data, scan
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, read_docs, write_documents


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(map(int, str(digit * (1 + n % 2))))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# Simple regexes for the PII types that are always reported, each with a validator for the match and its digits.
REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def report(doc_id: int, text: str) -> tuple:
    spans = [
        (kind, match.start(), match.end())
        for kind, (regex, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
    ]
    digest = hashlib.sha256(
        ",".join(":".join(map(str, span)) for span in spans).encode()
    ).hexdigest()
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS),
        digest,
    )


def find_pii(text: str) -> list[tuple[str, str]]:
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in scan(pa.array([text]))[0].as_py()
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 ana@mail.example.com.", [("email", "ana@mail.example.com")]),
        ("192.0.2.17 or 192.0.2.256", [("ip", "192.0.2.17")]),
        (
            "4111 1111 1111 1111 or 4111 1111 1111 1112",
            [("card", "4111 1111 1111 1111")],
        ),
        ("4111111111111111 1229 123", [("card", "4111111111111111")]),
        (
            "DE89370400440532013000 or DE88370400440532013000",
            [("iban", "DE89370400440532013000")],
        ),
        ("+1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("Call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("(202) 555-0143", []),
        ("Call about order 202-555-0143", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("123-45-6789", []),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert find_pii(text) == expected


def test_context_adjusts_base_span_score_without_dropping_it():
    scores = [
        row[0]["score"]
        for row in scan(
            pa.array(["version 1.2.3.4", "1.2.3.4", "host 1.2.3.4"])
        ).to_pylist()
    ]
    assert scores[0] < 0.5 < scores[1] < scores[2]


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 9000}1.2.3.4 b@example.com"
    assert [kind for kind, _ in find_pii(text)] == ["ip", "email"]


def test_base_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "1",
        "25",
        "300",
        ".7",
        " ",
        "-",
        "+4",
        "(",
        "é",
        "4111111111111111",
        "555 01",
    ]
    docs = [
        *read_docs(sample_dir),
        *((-n, "".join(rng.choices(fragments, k=40))) for n in range(1, 2000)),
    ]
    result_df = queries.personal_data_spans(spark, write_documents(tmp_path, docs))
    assert_same_rows(
        result_df.drop("spans", "top_score").collect(), [report(*doc) for doc in docs]
    )


def test_redacts_pii_and_preserves_edge_case_rows(spark):
    docs_df = create_docs_df(
        spark, [*EDGE_CASE_DOCS, (1, "é 192.0.2.1@example.com, 192.0.2.2")]
    )
    counts_df = find_personal_data(docs_df).selectExpr("doc_id", "size(findings)")
    assert_same_rows(
        counts_df.collect(), [*((doc_id, 0) for doc_id, _ in EDGE_CASE_DOCS), (1, 3)]
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text").collect(),
        [*EDGE_CASE_DOCS, (1, "é [EMAIL], [IP]")],
    )


def test_empty_input_returns_no_findings(spark):
    assert find_personal_data(create_docs_df(spark, [])).collect() == []
