"""Rule-based quality filtering using per-document metrics and a bitmask of failed rules.

Texts are read once to compute metrics and evaluate every rule. A policy is just a mask over the failure bits, so
policies can be changed, compared and ablated on the stored results without rereading any text. The module uses
only native Spark expressions, and never shuffles texts or words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import WORD_PATTERN, bind_once, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Failure condition for each rule. Order determines the bit positions in stored results, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"No such rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.rules,
        "symbols",
        "shouting",
        "few_letters",
        "word_length",
        "repeated_lines",
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, "some_repeated_lines", "some_symbols", "too_long")
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, text metrics and the `failed_rules` bitmask for each row.

    - `n_words` and `word_chars`: number of words (split on ASCII whitespace) and their total code points.
    - `n_symbols`, `n_letters` and `n_capitals`: character counts by class.
    - `n_lines` and `n_dup_lines`: number of non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.

    Null or empty texts get 0 for every metric and fail `too_short`. Very long texts are processed in full in
    O(n log n) time. Null ids and duplicate rows are preserved, other columns are ignored, and empty input yields
    an empty result.
    """
    return _with_rule_results(docs, F.col("doc_id").cast("long").alias("doc_id"))


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `policy` version, a `kept` flag and any rejection `reasons` to the rule results."""
    reasons = [
        F.when(F.col("failed_rules").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    reasons_array = F.array_compact(F.array(*reasons).cast("array<string>"))
    return rule_results.withColumns(
        {
            "kept": policy.keeps(),
            "policy": F.lit(policy.version),
            "reasons": reasons_array,
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass `policy`, preserving all columns regardless of name. Rows are evaluated independently."""
    return (
        _with_rule_results(docs, F.struct("*").alias("row"))
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = (MINIMAL, STANDARD, STRICT)
) -> DataFrame:
    """Compute the impact of each rule in each policy from a single count of the distinct failure bitmasks.

    `n_failed` documents fail the rule. Of those, `n_regained` (totalling `words_regained` words) fail no other rule
    in the policy and would be added to `n_kept` if the rule were removed. `fails_with` is the bitmask of other rules
    failed by any of the failing documents, and `implies` of those failed by all of them. Empty input yields no rows.
    """
    mask_counts = rule_results.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(*map(F.lit, (policy.version, name, policy.mask, RULE_BITS[name])))
        for policy in policies
        for name in policy.rules
    ]
    agg_exprs = [
        "sum(if(failed_rules & mask = 0, docs, 0)) AS n_kept",
        "sum(if(failed_rules & bit != 0, docs, 0)) AS n_failed",
        "sum(if(failed_rules & mask = bit, docs, 0)) AS n_regained",
        "sum(if(failed_rules & mask = bit, words, 0)) AS words_regained",
        "coalesce(bit_or(failed_rules & ~bit) FILTER (WHERE failed_rules & bit != 0), 0) AS fails_with",
        "coalesce(bit_and(failed_rules & ~bit) FILTER (WHERE failed_rules & bit != 0), 0) AS implies",
    ]
    exploded = mask_counts.select(
        "*", F.inline(F.array(*policy_rules)).alias("policy", "rule", "mask", "bit")
    )
    return exploded.groupBy("policy", "rule").agg(*map(F.expr, agg_exprs))


def _with_rule_results(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Spark never inlines a generator's output into downstream filters, so metrics are computed once per text.
    metrics = docs.select(
        passthrough_col, F.inline(F.array(_compute_text_metrics(text_or_empty())))
    )
    failure_bits = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return metrics.withColumn(
        "failed_rules", reduce(lambda mask, bit: mask.bitwiseOR(bit), failure_bits)
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
            "n_capitals": F.length(text) - count_chars_excluding(r"\p{Lu}+"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting integers is cheap, so n-grams are sorted by hash first. Only those with equal hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] if i else words[start] for i in range(REPEAT_WINDOW)]

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    hash_matches = _filter_duplicate_entries(
        hashed, lambda entry: F.shiftright(entry, 32)
    )
    candidate_starts = F.transform(
        hash_matches, lambda entry: entry.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("at")
        ),
    )
    repeated_ngrams = _filter_duplicate_entries(
        candidate_ngrams, lambda entry: entry["words"]
    )
    covered_positions = F.transform(
        repeated_ngrams,
        lambda entry: F.array(*(entry["at"] + i for i in range(REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind_once(F.sort_array(entries), keep_adjacent_duplicates)
