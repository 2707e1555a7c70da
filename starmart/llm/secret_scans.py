"""Secret detection: regexes find candidates, and a character-level neural network scores each one in context.

The first three patterns are marked `certain`: their matches are scored but always reported. The rest are broader,
so their matches are reported only if the score passes the classifier's threshold.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.char_network import Classifier, Example, Snippet, fit
from starmart.llm.findings import (
    Pattern,
    Candidate,
    scan_documents,
    to_findings_array,
    find_candidates,
    redact_documents,
    filter_findings,
)
from starmart.llm.secret_examples import generate_synthetic_lines

CHARS_BEFORE, CHARS_AFTER = 28, 12
TEXTS_PER_STEP = 256


def _looks_generated(match: re.Match) -> bool:
    """Return whether the match mixes letters and digits or has at least three lower-to-upper case transitions."""
    token = match[0]
    return (
        bool(re.search("[0-9]", token) and re.search("[A-Za-z]", token))
        or len(re.findall("[a-z][A-Z]", token)) >= 3
    )


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        hint=r"[:=]",
        accepts=lambda match: len(match[2]) >= 12,
        certain=True,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{14,}", hint=r"AKIA", certain=True),
    Pattern("hex", r"[0-9a-f]{16,}", hint=r"[0-9a-f]{16}", certain=True),
    Pattern(
        "credential",
        r"""(?i)(?:(?:pass(?:word|wd|phrase)|pwd|secret|token|key|credentials?)["']? *[:=] *["']?|bearer +)"""
        r"""(?P<span>[^\s"',;]{8,})""",
        hint=r"(?i)[:=]|bearer ",
    ),
    Pattern("credential", r"://[^\s:/@]+:(?P<span>[^\s/@]+)@", hint=r"://"),
    Pattern(
        "generated",
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        hint=r"[A-Za-z0-9+/_-]{20}",
        accepts=_looks_generated,
    ),
    Pattern(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
        hint=r"-----BEGIN ",
    ),
)


def train_classifier(
    findings: DataFrame, min_recall: float = 0.98, max_examples: int = 50_000
) -> Classifier:
    """Train a classifier on reviewed findings with columns `text`, span `start` and `end`, and `is_secret`.

    Uses at most `max_examples` rows, sampled by hash. Rows with nulls or an empty span are dropped.
    """
    valid_findings = (
        findings.select("text", "start", "end", "is_secret")
        .dropna()
        .filter("0 <= start AND start < end")
    )
    snippets = valid_findings.selectExpr(
        f"right(left(text, start), {CHARS_BEFORE}) AS before",
        "substring(text, start + 1, end - start) AS candidate",
        f"substring(text, end + 1, {CHARS_AFTER}) AS after",
        "boolean(is_secret) AS is_secret",
    )
    sample = (
        snippets.orderBy(F.xxhash64(*snippets.columns)).limit(max_examples).collect()
    )
    return fit(
        [Example(Snippet(*row[:3]), row.is_secret) for row in sample], min_recall
    )


def train_default_classifier(
    n_lines: int = 6000, min_recall: float = 0.98
) -> Classifier:
    """Train a classifier on the pattern matches in `n_lines` labeled synthetic lines."""
    lines = list(generate_synthetic_lines(n_lines))
    examples = [
        Example(_extract_snippet(text, candidate), lines[row].is_secret)
        for row, text, candidates in find_candidates(
            pa.array([line.text for line in lines]), PATTERNS
        )
        for candidate in candidates
        if candidate.start < lines[row].end and lines[row].start < candidate.end
    ]
    return fit(list(dict.fromkeys(examples)), min_recall)


def scan(strings: pa.Array, classifier: Classifier) -> pa.Array:
    """Scan each string for secrets and return its findings."""
    findings_by_row = {}
    for batch in batched(find_candidates(strings, PATTERNS), TEXTS_PER_STEP):
        snippets = [
            _extract_snippet(text, candidate)
            for _, text, candidates in batch
            for candidate in candidates
        ]
        scores = iter(classifier.probabilities(snippets).tolist())
        for row, _, candidates in batch:
            findings_by_row[row] = filter_findings(
                [candidate.scored(next(scores)) for candidate in candidates],
                classifier.threshold,
            )
    return to_findings_array(findings_by_row, len(strings))


def find_secrets(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each row's `doc_id` and `findings` with their probabilities, sorted by start offset. Does not shuffle.

    Null or empty text has no findings, and long texts and candidates are not truncated. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input produces an empty result.
    """
    return scan_documents(docs, partial(scan, classifier=classifier))


def redact_secrets(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace each finding in `text` with `[KIND]`, preserving all rows and columns. Null text stays null."""
    return redact_documents(docs, partial(scan, classifier=classifier))


def _extract_snippet(text: str, candidate: Candidate) -> Snippet:
    _, start, end = candidate
    return Snippet(
        text[max(0, start - CHARS_BEFORE) : start],
        text[start:end],
        text[end : end + CHARS_AFTER],
    )
