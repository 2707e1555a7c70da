"""Build training sequences from raw documents: filter, remove exact and near duplicates, redact secrets, and pack.

Each stage takes a Spark session, the previous stage's output, and the input directory. Every stage except the last
preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import read_documents, stored
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_sequences, pieces
from starmart.llm.quality_rules import filter_by_policy
from starmart.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, WORD_TOKENIZER
from starmart.llm.secret_scans import redact_secrets, train_default_classifier


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the longest document and breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with its type and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(docs, train_default_classifier())
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each segment's position. Null text is treated as empty."""
    return pieces(
        pack_sequences(docs, WORD_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
