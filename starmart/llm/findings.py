"""Shared helpers for the secret and PII scanners: prefiltered regex patterns, span lists and redaction."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    Batches,
    map_batches,
    prepare_workers,
    task_memory,
    select_texts,
)

# Maps an array of texts to an array with one list of findings per text.
Scan = Callable[[pa.Array], pa.Array]

FINDINGS_TYPE = (
    "array<struct<kind string, start int, end int, score double, certain boolean>>"
)
_FINDING_FIELDS = [
    ("kind", "string"),
    ("start", "int32"),
    ("end", "int32"),
    ("score", "float64"),
    ("certain", "bool"),
]


class Finding(NamedTuple):
    """A detected span in code points, with `end` exclusive. A `certain` finding is reported regardless of score."""

    kind: str
    start: int
    end: int
    score: float
    certain: bool


@dataclass(frozen=True)
class Pattern:
    """A detection rule whose candidate spans are the matches of `regex` that pass the `accepts` validator.

    `hint` is a prefilter regex that must match every text containing a candidate. It runs on a whole batch in linear
    time, so most texts are never converted to Python strings. A capture group named `span` narrows the reported span.
    """

    kind: str
    regex: str
    hint: str
    accepts: Callable[[re.Match], object] = bool
    certain: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        compiled = re.compile(self.regex, re.ASCII)
        group = compiled.groupindex.get("span", 0)
        return (
            match.span(group)
            for match in compiled.finditer(text)
            if self.accepts(match)
        )


class Candidate(NamedTuple):
    pattern: Pattern
    start: int
    end: int

    def scored(self, score: float) -> Finding:
        return Finding(
            self.pattern.kind, self.start, self.end, score, self.pattern.certain
        )


def find_candidates(
    texts: pa.Array, patterns: Sequence[Pattern]
) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the row index, text and candidate spans for each text with at least one candidate."""
    patterns_by_row = defaultdict(list)
    for pattern in patterns:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            patterns_by_row[row].append(pattern)
    for row, row_patterns in patterns_by_row.items():
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        if candidates := [
            Candidate(pattern, *span)
            for pattern in row_patterns
            for span in pattern.spans(text)
        ]:
            yield row, text, candidates


def filter_findings(candidates: Sequence[Finding], threshold: float) -> list[Finding]:
    """Keep `certain` findings and those that meet `threshold` and are not inside a kept span, sorted by start."""
    findings, max_end = [], 0
    for finding in sorted(
        candidates,
        key=lambda candidate: (candidate.start, -candidate.end, not candidate.certain),
    ):
        if finding.certain or (finding.score >= threshold and finding.end > max_end):
            findings.append(finding)
            max_end = max(max_end, finding.end)
    return findings


def to_findings_array(
    findings_by_row: dict[int, list[Finding]], num_rows: int
) -> pa.Array:
    return pa.array(
        [findings_by_row.get(row, []) for row in range(num_rows)],
        pa.list_(pa.struct(_FINDING_FIELDS)),
    )


def scan_documents(docs: DataFrame, scan: Scan) -> DataFrame:
    """Scan each document and return its `doc_id` and `findings`."""

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "findings": scan(batch["text"])}
            )

    return map_batches(
        select_texts(docs), scan_batches, f"doc_id long, findings {FINDINGS_TYPE}"
    )


def redact_documents(docs: DataFrame, scan: Scan) -> DataFrame:
    """Redact the findings in `text` with `redact_spans`, preserving all rows and other columns."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            for texts in batches:
                yield redact_spans(texts, scan(texts))

    return docs.withColumn("text", redact(F.col("text").cast("string")))


def listed(findings: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """Format findings as comma-separated `kind:start:end`, sorted by start then `kinds` (kind first if `by_kind`)."""

    def to_sortable_entry(finding: Column) -> Column:
        sort_keys = [
            finding["start"].alias("start"),
            F.array_position(F.lit(list(kinds)), finding["kind"]).alias("kind"),
        ]
        label = F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ).alias("label")
        return F.struct(*(reversed(sort_keys) if by_kind else sort_keys), label)

    return F.array_join(
        F.sort_array(F.transform(findings, to_sortable_entry))["label"], ","
    )


def redact_spans(texts: pa.Array, findings: pa.Array) -> pa.Array:
    """Replace each finding with a `[KIND]` placeholder. Overlapping findings share a single placeholder."""
    has_findings = pc.greater(pc.list_value_length(findings), 0)
    replacements = []
    for text, spans in zip(
        texts.filter(has_findings), findings.filter(has_findings).to_pylist()
    ):
        text = text.as_buffer().to_pybytes().decode(errors="replace")
        parts = []
        cursor = 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        replacements.append("".join([*parts, text[cursor:]]))
    return pc.replace_with_mask(texts, has_findings, pa.array(replacements, texts.type))
