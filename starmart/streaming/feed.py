"""The input stream of order lines and helpers shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.channels import CHANNELS
from starmart.operators.clean import union_channels
from starmart.session import ROCKSDB_SETTINGS, configured
from starmart.sources.parquet import ParquetSource
from starmart.sources.schemas import INGESTION_COLUMNS
from starmart.sources.versioned import VersionedTable


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started job: its streaming query and a function that reads its current output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def read_sales_stream(
    source: ParquetSource, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw order lines of both channels as one stream, including revision numbers and arrival times."""
    streams = (
        source.stream(channel.source_table, INGESTION_COLUMNS, files_per_batch)
        for channel in CHANNELS
    )
    return union_channels(*streams)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that uses the RocksDB state store for any state.

    `every` is the trigger interval, such as `5 minutes`. If None, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with configured(spark, ROCKSDB_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def make_idempotent_batch_writer(
    table: VersionedTable, write_fn: Callable[[DataFrame, str], object]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that writes each micro-batch as a load of `table`, unless already committed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if table.has_load(load_id):
            # Consume the replayed batch anyway: Spark only commits its state once all rows have been read.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, load_id)

    return write_batch
