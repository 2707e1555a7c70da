"""Corpus queries with production settings. Each runs over the full `documents` table in a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    exact_dedup,
    packing,
    personal_data,
    quality_rules,
    secret_scans,
    sentence_pieces,
)
from starmart.llm.corpus import read_documents, stored
from starmart.llm.findings import Pattern, listed
from starmart.llm.near_duplicates import cluster_near_duplicates
from starmart.llm.repeated_bytes import remove_repeated_bytes
from starmart.llm.repeated_words import remove_repeated_words
from starmart.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Pack documents into cost-balanced training sequences and return the position of each document piece."""
    return packing.pieces(
        packing.pack_sequences(
            read_documents(spark, folder), tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS
        )
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str = WORD_TOKENIZER,
    max_tokens: int = 2048,
) -> DataFrame:
    """Return byte and token counts per document, flagging documents that exceed the model's context length."""
    counts = count_tokens(read_documents(spark, folder), tokenizer)
    over_limit = (F.col("n_tokens") > max_tokens).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def piece_encodings(
    spark: SparkSession, folder: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = sentence_pieces.encode(read_documents(spark, folder), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "ids"
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize the result per document."""
    cleaned = remove_repeated_bytes(read_documents(spark, folder))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    findings = secret_scans.find_secrets(
        read_documents(spark, folder), secret_scans.train_default_classifier()
    )
    return _summarize_findings(findings, secret_scans.PATTERNS, by_kind=False)


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word sequences that occur in an earlier document and summarize the result per document."""
    cleaned = remove_repeated_words(read_documents(spark, folder))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 75% similarity on five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace differences."""
    dedup_results = exact_dedup.find_exact_duplicates(
        spark, f"{folder}/documents.parquet"
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the personal data (PII) detected in each document."""
    findings = personal_data.find_personal_data(read_documents(spark, folder))
    return _summarize_findings(findings, personal_data.PATTERNS, by_kind=True)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document quality metrics and the minimal and standard policy outcomes from stored rule results."""
    rule_results = stored(quality_rules.evaluate_rules(read_documents(spark, folder)))
    return quality_rules.apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.MINIMAL.keeps()).alias("base_failed"),
        *("kept", "policy", "failed_rules"),
        F.array_join("reasons", ",").alias("reasons"),
    )


def _summarize_findings(
    findings: DataFrame, patterns: Sequence[Pattern], by_kind: bool
) -> DataFrame:
    """List all findings, and count and hash the `certain` ones, which are independent of the model and threshold."""
    kinds = list(dict.fromkeys(pattern.kind for pattern in patterns))
    certain = F.filter("findings", lambda finding: finding["certain"])
    counts = [
        (F.size(certain) - F.size(F.array_remove(certain["kind"], pattern.kind)))
        .cast("long")
        .alias(f"n_{pattern.kind}")
        for pattern in patterns
        if pattern.certain
    ]
    return findings.select(
        "doc_id",
        *counts,
        F.sha2(listed(certain, kinds, by_kind), 256).alias("base_sha256"),
        listed(F.col("findings"), kinds, by_kind).alias("spans"),
        F.array_max("findings.score").alias("top_score"),
    )
