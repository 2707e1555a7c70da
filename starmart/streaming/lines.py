"""Streaming jobs that clean or deduplicate order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.clean import clean_lines
from starmart.operators.versions import LINE_KEYS
from starmart.sources.versioned import VersionedTable
from starmart.streaming.feed import RunningJob, make_idempotent_batch_writer, start

CLEAN_COLUMNS = (
    *LINE_KEYS,
    "ProductKey",
    "ClienteKey",
    "SalesTerritoryKey",
    "OrderDate",
    "OrderQuantity",
    "SalesAmount",
    "Lucro",
    "Margem_Pct",
    "Ticket_Medio",
    "Receita_Liquida",
    "LoadedAt",
)

# Rows that match on these columns are duplicates, regardless of arrival time.
DEDUP_KEYS = (
    *LINE_KEYS,
    "RevisionNumber",
    "OrderDateKey",
    "ProductKey",
    "ClienteKey",
    "OrderQuantity",
    "SalesAmount",
)


def start_clean_sales_stream(
    stream_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Clean incoming lines as the batch job does and append them to a Parquet table. Stateless and shuffle-free."""
    cleaned_df = clean_lines(stream_df).select(*CLEAN_COLUMNS)
    path = f"{folder}/sales"
    query = start(
        stream_df.sparkSession,
        cleaned_df.writeStream.format("parquet").option("path", path),
        folder,
        every,
    )
    return RunningJob(
        query,
        lambda: stream_df.sparkSession.read.schema(cleaned_df.schema).parquet(path),
    )


def start_dedup_stream(
    stream_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Deduplicate and append incoming lines, dropping exact duplicates and redeliveries but keeping revisions.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if and only if it was first and last seen in the same micro-batch.
    The state holds an entry for every distinct row, since a redelivery can arrive at any time.
    """
    table = VersionedTable(stream_df.sparkSession, f"{folder}/lines")
    deduplicated_df = (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*DEDUP_KEYS)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        make_idempotent_batch_writer(table, table.append_compacting)
    )
    return RunningJob(start(stream_df.sparkSession, writer, folder, every), table.read)
