"""Queries that build warehouse tables and run warehouse jobs from a directory of source tables.

Any output is written to a new scratch directory on shared storage that lasts for the lifetime of the application.
To build a persistent warehouse, use `starmart.plans.refresh`.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.channels import CHANNELS, INTERNET, RESELLER, Channel
from starmart.operators import clean, extract, marts, star
from starmart.operators.tables import union_by_name
from starmart.plans import layers
from starmart.plans.refresh import STAGES, Warehouse, refresh
from starmart.quality.inventory import build_inventory
from starmart.quality.missing import report_filled_measures, report_nulls
from starmart.reports.abc import CLASS_METRICS, log_class_metrics
from starmart.session import run_concurrently, map_concurrently
from starmart.sources.catalog import SparkDatabase, TableExistsError, publish_and_read
from starmart.sources.layer import ParquetLayer
from starmart.sources.parquet import ParquetSource
from starmart.sources.scratch import create_scratch_dir
from starmart.views import SourceViews

log = logging.getLogger(__name__)

_REVENUE_TOTALS = dict.fromkeys(
    [*layers.RAW_FACT_TABLES, star.FACT_TABLE, marts.ABC_MART], ("revenue",)
)


def _build_warehouse_up_to(
    spark: SparkSession, source_dir: str, layer: str
) -> Warehouse:
    """Create a temporary warehouse and run every stage up to and including `layer`."""
    warehouse = Warehouse.temporary(spark)
    for stage in STAGES[: STAGES.index(layer) + 1]:
        refresh(warehouse, ParquetSource(spark, source_dir), stage)
    return warehouse


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all three layers and list each table with its row count and revenue."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, ParquetSource(spark, source_dir))

    def summarize_layer(layer: str) -> DataFrame:
        inventory_df = build_inventory(warehouse.tables(layer), _REVENUE_TOTALS)
        return inventory_df.selectExpr(
            f"'{layer}' AS layer", "table_name", "row_count", "revenue"
        )

    return union_by_name(map_concurrently(spark, summarize_layer, STAGES))


def raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the eight raw tables and list them with their sizes and revenue."""
    inventory_df = build_inventory(
        _build_warehouse_up_to(spark, source_dir, "raw").tables("raw"), _REVENUE_TOTALS
    )
    return inventory_df.selectExpr(
        "table_name", "'ok' AS status", "row_count", "column_count", "revenue"
    )


def trusted_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the seven trusted tables and list them with their sizes and the fact table's control totals."""
    tables = _build_warehouse_up_to(spark, source_dir, "trusted").tables("trusted")
    return build_inventory(
        tables, {star.FACT_TABLE: ("revenue", "profit", "net_revenue")}
    )


def refined_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema and both marts, and list the nine tables with their sizes and the fact table's control totals."""
    database = _build_warehouse_up_to(spark, source_dir, "refined").refined
    return build_inventory(
        {table: database.read(table) for table in database.tables()},
        {star.FACT_TABLE: ("revenue", "profit")},
    )


def _ingest_raw_sales(
    spark: SparkSession, source_dir: str, channel: Channel
) -> DataFrame:
    raw = ParquetLayer(spark, create_scratch_dir(spark))
    raw.write(
        extract.EXTRACTS[channel.raw_table](ParquetSource(spark, source_dir)),
        channel.raw_table,
    )
    return raw.read(channel.raw_table)


def raw_internet_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the internet order lines into a raw table and read it back."""
    return _ingest_raw_sales(spark, source_dir, INTERNET)


def raw_reseller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the reseller order lines into a raw table and read it back."""
    return _ingest_raw_sales(spark, source_dir, RESELLER)


def raw_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract products with their subcategory and category."""
    return extract.products(SourceViews.of(spark, source_dir).source)


def raw_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract customers with their location and sales territory."""
    return extract.customers(SourceViews.of(spark, source_dir).source)


def raw_reseller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract resellers with their location."""
    return extract.resellers(SourceViews.of(spark, source_dir).source)


def clean_internet_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill null measures in internet sales, derive profit, margin, average ticket and periods, and log remaining nulls."""
    cleaned_df = clean.clean_sales(
        SourceViews.of(spark, source_dir).raw(INTERNET.raw_table), INTERNET
    )
    report_nulls(INTERNET.raw_table, cleaned_df)
    return cleaned_df


def clean_reseller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean reseller sales the same way as internet sales, and log imputed measures and remaining nulls."""
    raw_df = SourceViews.of(spark, source_dir).raw(RESELLER.raw_table)
    cleaned_df = clean.clean_sales(raw_df, RESELLER)
    table = RESELLER.raw_table
    run_concurrently(
        spark,
        partial(report_filled_measures, table, raw_df),
        partial(report_nulls, table, cleaned_df),
    )
    return cleaned_df


def clean_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trusted product table, with default labels and potential margin."""
    return SourceViews.of(spark, source_dir).trusted("dim_product")


def clean_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trusted customer table, with location defaults, full name and income band."""
    return SourceViews.of(spark, source_dir).trusted("dim_customer")


def clean_reseller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trusted reseller table, with defaults for business type and location."""
    return SourceViews.of(spark, source_dir).trusted("dim_reseller")


def clean_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trusted date table for the reporting years, with period labels and the year-end flag."""
    return SourceViews.of(spark, source_dir).trusted("dim_date")


def clean_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trusted promotion table."""
    return SourceViews.of(spark, source_dir).trusted("dim_promotion")


def _read_channel_tables(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [
        SourceViews.of(spark, source_dir).source.read(channel.source_table)
        for channel in CHANNELS
    ]


def unify_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both cleaned channels to the trusted fact table with a gapless surrogate key, and read it back."""
    trusted = ParquetLayer(spark, create_scratch_dir(spark))
    layers.store_unified_fact(*_read_channel_tables(spark, source_dir), trusted)
    return trusted.read(star.FACT_TABLE)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the sales fact table and read it back."""
    database = SparkDatabase.temporary(spark)
    keyed_df = clean.union_channels_with_keys(
        *_read_channel_tables(spark, source_dir), whole_files=True
    )
    layers.publish_fact(clean.build_unified_fact(keyed_df), database)
    return database.read(star.FACT_TABLE).select("VendaKey", *star.FACT_COLUMNS)


def _publish_dimension(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return publish_and_read(SourceViews.of(spark, source_dir).dimension(table), table)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product dimension and read it back."""
    return _publish_dimension(spark, source_dir, "dim_produto")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer dimension and read it back."""
    return _publish_dimension(spark, source_dir, "dim_cliente")


def dim_reseller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the reseller dimension and read it back."""
    return _publish_dimension(spark, source_dir, "dim_revendedor")


def dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the territory dimension and read it back."""
    return _publish_dimension(spark, source_dir, "dim_territorio")


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the date dimension and read it back."""
    return _publish_dimension(spark, source_dir, "dim_tempo")


def abc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the ABC class of every sold product, log each class's share, and read the mart back."""
    views = SourceViews.of(spark, source_dir)
    database = SparkDatabase.temporary(spark)
    report = database.publish(
        marts.abc_curve(views.sales, views.products),
        marts.ABC_MART,
        figures=CLASS_METRICS,
    )
    log_class_metrics(report.figures)
    return database.read(marts.ABC_MART)


def seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish revenue, profit, line count, average ticket and margin by quarter and channel, and read the mart back."""
    return publish_and_read(
        marts.seasonality(SourceViews.of(spark, source_dir).sales),
        marts.SEASONALITY_MART,
    )


def publish_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exercise the write modes on one table: replace twice, append, then attempt a `fail`-mode write, which is rejected."""
    columns = (
        "SalesOrderNumber",
        "SalesOrderLineNumber",
        "SalesAmount",
        "OrderDate",
        "ShipDate",
    )
    internet_df, reseller_df = (
        clean.align_channel_schema(df, channel).select("Canal", *columns)
        for df, channel in zip(_read_channel_tables(spark, source_dir), CHANNELS)
    )
    database = SparkDatabase.temporary(spark)
    table = "order_lines"
    database.publish(reseller_df, table)
    database.publish(internet_df, table, if_exists="replace")
    database.publish(reseller_df, table, if_exists="append")
    try:
        database.publish(internet_df, table, if_exists="fail")
    except TableExistsError as error:
        log.error("Publish refused: %s", error)
    return database.read(table)
