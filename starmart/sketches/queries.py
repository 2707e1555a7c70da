"""Approximate queries that run against a refreshed warehouse or a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sketches import abc, lines
from starmart.sources.layer import ParquetLayer
from starmart.sources.scratch import create_scratch_dir
from starmart.views import get_views


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per channel and month, then read them back to estimate distinct buyers and orders."""
    layer = ParquetLayer(spark, create_scratch_dir(spark))
    layer.write(
        lines.monthly_summaries(get_views(spark, data_dir).sales), "monthly_summaries"
    )
    return lines.estimate_distinct_counts(layer.read("monthly_summaries"))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line margin quantiles per channel and category."""
    views = get_views(spark, data_dir)
    return lines.estimate_margin_quantiles(views.sales, views.products)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products per channel, with estimated order line counts."""
    return lines.find_frequent_products(get_views(spark, data_dir).sales)


def approx_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ABC classes per channel, with a tolerance of one percentage point at both thresholds."""
    return abc.estimate_abc_classes(get_views(spark, data_dir).sales)
