"""Personal data (PII) detection using regex matching, checksum validation and context-word scoring.

Email and IP addresses, valid card numbers and international phone numbers are marked `certain` and always
reported. Formats that can also match ordinary numbers, such as national phone numbers, are reported only if their
score is high enough.
"""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.findings import (
    Pattern,
    Candidate,
    scan_documents,
    to_findings_array,
    find_candidates,
    redact_documents,
    filter_findings,
)

DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.35


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 13616 checksum: move the first four characters to the end, map letters to 10-35, check mod 97 is 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_iban(match: re.Match) -> bool:
    iban = match[0].replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


PATTERNS = (
    # The optional domain and the lookbehind keep these two patterns linear-time on long runs of letters or digits.
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        hint=r"@[A-Za-z0-9-]+\.",
        accepts=lambda match: match[1],
        certain=True,
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        hint=r"\.[0-9]+\.[0-9]",
        accepts=_is_ip,
        certain=True,
    ),
    Pattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9]([ -]?[0-9]){12}",
        accepts=_is_card,
        certain=True,
    ),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        accepts=lambda match: 9 <= len(_extract_digits(match)) <= 15,
        certain=True,
    ),
    # Match card numbers next to other digits, such as an expiry date, where the full run would fail the checksum.
    Pattern(
        "card",
        r"\b[2-6][0-9]{3}(?:([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -]?)[0-9]{6}\2[0-9]{5})\b",
        hint=r"[0-9]([ -]?[0-9]){14}",
        accepts=_is_card,
    ),
    Pattern(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=r"[A-Z]{2}[0-9]{2}",
        accepts=_is_iban,
    ),
    Pattern(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        hint=r"-[0-9]{2}-",
    ),
    Pattern(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
    ),
)


class ScoringRule(NamedTuple):
    """The base score of a validated match and the context words that boost it."""

    score: float
    words: str


# Context words are English, Spanish, French and German.
SCORING_RULES = {
    "email": ScoringRule(0.85, "email mail contact write correo courriel kontakt"),
    "ip": ScoringRule(0.6, "ip address host client login dirección adresse"),
    "card": ScoringRule(
        0.65,
        "card credit debit visa mastercard amex cvv expires tarjeta carte karte kreditkarte",
    ),
    "phone": ScoringRule(
        0.7, "phone tel call mobile fax teléfono móvil téléphone telefon handy"
    ),
    "iban": ScoringRule(0.8, "iban account bank transfer cuenta compte konto"),
    "ssn": ScoringRule(0.3, "ssn social security taxpayer"),
    "local_phone": ScoringRule(
        0.3, "phone tel call mobile fax teléfono móvil téléphone telefon handy"
    ),
}
# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build isbn sku serial order invoice tracking pedido commande bestellung".split()
)


def score(text: str, candidate: Candidate) -> float:
    """Return the base score for the candidate's kind, adjusted for positive and negative context words."""
    pattern, start, end = candidate
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    rule = SCORING_RULES[pattern.kind]
    adjustment = bool(words.intersection(rule.words.split())) - bool(
        words & NEGATIVE_CONTEXT_WORDS
    )
    return round(min(1.0, max(0.0, rule.score + CONTEXT_WEIGHT * adjustment)), 2)


def scan(strings: pa.Array, threshold: float = DEFAULT_THRESHOLD) -> pa.Array:
    """Return the personal data findings for each text."""
    findings_by_row = {
        row: filter_findings(
            [candidate.scored(score(text, candidate)) for candidate in candidates],
            threshold,
        )
        for row, text, candidates in find_candidates(strings, PATTERNS)
    }
    return to_findings_array(findings_by_row, len(strings))


def find_personal_data(
    docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id` and `findings` (sorted by start offset) for each row, without a shuffle.

    Null or empty texts have no findings, and very long texts are scanned in full in linear time. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input yields an empty result.
    """
    return scan_documents(docs, partial(scan, threshold=threshold))


def redact_personal_data(
    docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace each finding in `text` with `[KIND]`, preserving all rows and columns. Null texts stay null."""
    return redact_documents(docs, partial(scan, threshold=threshold))
