"""Data quality queries.

`folder` accepts a refreshed warehouse or a directory of source tables. `source_dir` must be the latter,
because the query reads data that a refresh does not retain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.channels import CHANNELS
from starmart.operators import star
from starmart.operators.tables import union_by_name
from starmart.plans.queries import unify_channels
from starmart.quality import integrity, inventory, missing, quarantine
from starmart.session import map_concurrently
from starmart.sources.layer import ParquetLayer
from starmart.sources.parquet import ParquetSource
from starmart.sources.schemas import EXTRACTED_TABLES
from starmart.sources.scratch import create_scratch_dir
from starmart.views import SourceViews, get_views


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile missing values in every column of the extracted source tables, as stored."""
    tables = map_concurrently(
        spark, ParquetSource(spark, source_dir).as_stored, EXTRACTED_TABLES
    )
    return missing.profile_nulls(
        {f"src_{name}": df for name, df in zip(EXTRACTED_TABLES, tables)}
    )


def imputed_cell_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null measure values that cleaning fills with 0 and sum the affected revenue."""
    return missing.count_imputed_cells(get_views(spark, folder).raw_lines)


def dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and summary statistics for each dimension in the star schema."""
    dimensions = map_concurrently(
        spark, get_views(spark, folder).dimension, star.DIMENSIONS
    )
    return inventory.profile_dimensions(
        {
            **dict(zip(star.DIMENSIONS, dimensions)),
            star.CHANNEL_DIMENSION: star.build_channel_dimension(spark),
        }
    )


def channel_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the unified fact table and reconcile it with both source channels."""
    fact_df = unify_channels(spark, source_dir)
    return integrity.reconcile_channels(
        SourceViews.of(spark, source_dir).raw_lines, fact_df
    )


def star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity between the sales fact table and its dimensions."""
    views = get_views(spark, folder)
    return integrity.check_referential_integrity(
        views.sales,
        views.products,
        views.territories,
        views.customers,
        views.resellers,
        views.calendar,
    )


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split raw order lines into accepted and quarantine tables, and return the quarantined lines with failure reasons."""
    source = ParquetSource(spark, source_dir)
    raw_lines = union_by_name(
        source.as_stored(channel.source_table).selectExpr(
            f"'{channel.name}' AS Canal", "*"
        )
        for channel in CHANNELS
    )
    layer = ParquetLayer(spark, create_scratch_dir(spark))
    quarantine.quarantine_invalid_lines(raw_lines, source.read("product"), layer)
    return layer.read(quarantine.QUARANTINE_TABLE).select(
        "Canal",
        "SalesOrderNumber",
        "SalesOrderLineNumber",
        "RevisionNumber",
        "ProductKey",
        "OrderDateKey",
        "SalesAmount",
        "reasons",
    )


def repeated_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duplicated order lines and the resulting revenue overstatement."""
    return integrity.repeated_lines(SourceViews.of(spark, source_dir).deliveries)


def order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose lines have conflicting buyers, territories or dates."""
    return integrity.find_order_conflicts(get_views(spark, folder).sales)
