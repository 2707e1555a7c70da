"""Incremental exact deduplication of a growing corpus, using stateful streaming.

Texts are duplicates if they are identical after removing ASCII whitespace. The canonical document of each group is
the one with the most code points, with ties broken by the smallest id.

One stream hashes each new file once. A second tracks the canonical document's id and locator (file and row) for
every digest in RocksDB. The state never expires and holds no text. When digests match, both texts are fetched by
locator and compared in full, so a hash collision never drops a document. Only built-in Spark expressions
are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmart.llm.corpus import (
    doc_id_nulls_last,
    split_by_membership,
    stored,
    text_or_empty,
)
from starmart.operators.joins import lookup
from starmart.session import ROCKSDB_SETTINGS, configured
from starmart.sources.folder import Folder
from starmart.sources.scratch import create_scratch_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
LOCATOR_COLUMNS = ["file", "row"]
DIGEST_SCHEMA = "doc_id long, digest string, n_chars int, file string, row long"
CANONICAL_SCHEMA = (
    "digest string, keep_id long, keep_file string, keep_row long, group_size long"
)


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Deduplicates the Parquet file or directory `source`, keeping its state in `folder` on shared storage.

    The source is append-only: files may be added but not modified. An interrupted run resumes from its checkpoints.

    Null text is treated as empty. Very long texts are hashed and compared in full. Null ids sort last when
    breaking ties, and any remaining tie goes to the first row in file order, so exactly one row per group
    is kept. Other columns are ignored, and an empty source produces an empty result.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Ingest the files added since the last call."""
        reader = self.spark.readStream.schema(self._schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        parent, _, name = Folder(self.spark, self.source).uri().rpartition("/")
        hashed_stream = reader.parquet(f"{parent}/{{{name}}}").select(
            F.col("doc_id").cast("long").alias("doc_id"),
            self.digest(_content()).alias("digest"),
            F.length(text_or_empty()).alias("n_chars"),
            *_locator(),
        )
        self._run(
            hashed_stream.writeStream.format("parquet").option(
                "path", f"{self.folder}/arrivals"
            ),
            "arrivals",
        )

        digest_stream = self.spark.readStream.schema(DIGEST_SCHEMA).parquet(
            f"{self.folder}/arrivals"
        )
        writer = _select_canonical_rows(digest_stream, "digest").writeStream.outputMode(
            "update"
        )
        changelog_path = f"{self.folder}/keepers"
        self._run(
            writer.foreachBatch(
                lambda batch, _: batch.write.mode("append").parquet(changelog_path)
            ),
            "keepers",
        )

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `file` and `row` for each ingested row."""
        # Groups only grow, so the entry with the largest size is the latest, even if a batch was written twice.
        latest = F.max_by(
            F.struct("keep_id", "keep_file", "keep_row", "group_size"), "group_size"
        ).alias("latest")
        canonical = stored(
            self._table("keepers", CANONICAL_SCHEMA)
            .groupBy("digest")
            .agg(latest)
            .select("digest", "latest.*")
        )
        assignments = stored(
            lookup(self._table("arrivals", DIGEST_SCHEMA), canonical, "digest")
        )
        return self._confirmed(assignments).select(
            "doc_id",
            "keep_id",
            "group_size",
            _is_canonical().alias("kept"),
            "digest",
            *LOCATOR_COLUMNS,
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all their columns, excluding known duplicates."""
        duplicates = self.verdicts().filter("NOT kept").select(*LOCATOR_COLUMNS)
        source = self.spark.read.parquet(self.source)
        rows = source.select(
            F.struct("*").alias("fields"), *_locator(source.metadataColumn("_metadata"))
        )
        candidates, unmatched = split_by_membership(rows, duplicates, _locator_key())
        return (
            candidates.join(duplicates, LOCATOR_COLUMNS, "left_anti")
            .unionByName(unmatched)
            .select("fields.*")
        )

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self.source).select("doc_id", "text").schema

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).trigger(availableNow=True)
        with configured(self.spark, ROCKSDB_SETTINGS):
            writer.start().awaitTermination()

    def _table(self, name: str, schema: str) -> DataFrame:
        if not Folder(self.spark, self.folder).holds(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _confirmed(self, assignments: DataFrame) -> DataFrame:
        """Verify each digest match against its canonical text. On any hash collision, regroup matches by content."""
        matches = assignments.filter("group_size > 1")
        source = (
            self.spark.read.schema(self._schema)
            .parquet(self.source)
            .select("text", *_locator())
        )
        contents = split_by_membership(source, matches, _locator_key())[0].select(
            _content().alias("content"), *LOCATOR_COLUMNS
        )
        matches = stored(contents.join(matches, LOCATOR_COLUMNS))
        canonical = matches.filter(_is_canonical()).select(
            "digest", F.col("content").alias("original")
        )
        if (
            lookup(matches.filter(~_is_canonical()), canonical, "digest")
            .filter("content != original")
            .count()
            == 0
        ):
            return assignments
        candidates = matches.select(
            "doc_id", "digest", "n_chars", *LOCATOR_COLUMNS, "content"
        )
        regrouped = lookup(
            candidates, stored(_select_canonical_rows(candidates, "content")), "content"
        ).drop("content")
        return assignments.filter("group_size = 1").unionByName(regrouped)


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return `StreamingDeduplicator.verdicts` for a Parquet table's current rows, using application-scoped state."""
    return _run_deduplicator(spark, source).verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per group of exact duplicates, preserving all columns."""
    return _run_deduplicator(docs.sparkSession, _ensure_parquet_dir(docs)).kept_rows()


def _ensure_parquet_dir(docs: DataFrame) -> str:
    """Return a Parquet directory of exactly these rows, so they have locators. A plain scan reuses its source."""
    spark = docs.sparkSession
    input_dirs = {file.rpartition("/")[0] for file in docs.inputFiles()}
    if len(input_dirs) == 1:
        parquet_dir = input_dirs.pop()
        reader = spark.read.schema(docs.schema)
        for path in (parquet_dir, parquet_dir.removeprefix("file://")):
            if Folder(spark, path).holds("") and docs.sameSemantics(
                reader.parquet(path)
            ):
                return parquet_dir
    parquet_dir = f"{create_scratch_dir(spark)}/documents"
    docs.write.parquet(parquet_dir)
    return parquet_dir


def _run_deduplicator(spark: SparkSession, source: str) -> StreamingDeduplicator:
    deduplicator = StreamingDeduplicator(spark, source, create_scratch_dir(spark))
    deduplicator.catch_up()
    return deduplicator


def _content() -> Column:
    content = text_or_empty()
    for character in WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    return content


def _locator(metadata: Column | None = None) -> list[Column]:
    metadata = F.col("_metadata") if metadata is None else metadata
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _locator_key() -> Column:
    return F.shiftright(F.xxhash64("file"), 8) + F.col("row")


def _is_canonical() -> Column:
    return F.expr("file = keep_file AND row = keep_row")


def _select_canonical_rows(df: DataFrame, key: str) -> DataFrame:
    sort_key = F.struct(
        (-F.col("n_chars")).alias("shortness"),
        doc_id_nulls_last().alias("place"),
        *LOCATOR_COLUMNS,
        "doc_id",
    )
    groups = df.groupBy(key).agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return groups.selectExpr(
        key,
        "best.doc_id AS keep_id",
        "best.file AS keep_file",
        "best.row AS keep_row",
        "group_size",
    )
