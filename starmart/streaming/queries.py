"""Entry points that run each streaming job until it has processed all available files in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.catalog import SparkDatabase
from starmart.sources.parquet import ParquetSource
from starmart.sources.scratch import create_scratch_dir
from starmart.streaming import lines, orders, revenue
from starmart.streaming.feed import read_sales_stream
from starmart.views import SourceViews


def _read_source_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sales_stream(ParquetSource(spark, source_dir))


def stream_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the order lines of both channels and append them to one table as they arrive."""
    return lines.start_clean_sales_stream(
        _read_source_stream(spark, source_dir), create_scratch_dir(spark)
    ).finish()


def stream_distinct_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines with exact duplicates and redeliveries removed."""
    return lines.start_dedup_stream(
        _read_source_stream(spark, source_dir), create_scratch_dir(spark)
    ).finish()


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily totals by channel and territory group, including late-arriving lines."""
    territories_df = SourceViews.of(spark, source_dir).territories
    return revenue.start_daily_revenue_stream(
        _read_source_stream(spark, source_dir),
        territories_df,
        create_scratch_dir(spark),
    ).finish()


def stream_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-order totals computed from the latest version of each line."""
    return orders.start_order_totals_stream(
        _read_source_stream(spark, source_dir), create_scratch_dir(spark)
    ).finish()


def stream_abc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ABC classification published after the last micro-batch."""
    database = SparkDatabase.temporary(spark)
    return revenue.start_abc_curve_stream(
        _read_source_stream(spark, source_dir), database, create_scratch_dir(spark)
    ).finish()


def stream_target_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's revenue, its target, and the time the target was first reached."""
    raw_targets_df = SourceViews.of(spark, source_dir).source.read("sales_target")
    return revenue.start_target_progress_stream(
        _read_source_stream(spark, source_dir),
        raw_targets_df,
        create_scratch_dir(spark),
    ).finish()
