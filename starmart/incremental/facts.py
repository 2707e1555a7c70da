"""Incremental sales fact loads: append every row, or upsert the current version of each order line."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.clean import union_channels_with_keys, build_unified_fact
from starmart.operators.versions import LINE_KEYS, VERSION, current_versions
from starmart.sources.schemas import INGESTION_COLUMNS
from starmart.sources.scratch import checkpointed
from starmart.sources.versioned import Commit, VersionedTable

log = logging.getLogger(__name__)

# Columns stored in the current lines table in addition to the line key and version columns.
CURRENT_KEYS = ("OrderDateKey", "ProductKey", "ClienteKey", "SalesTerritoryKey")
CURRENT_MEASURES = ("OrderQuantity", "SalesAmount", "TotalProductCost")


def get_load_years(deliveries: DataFrame) -> list[int]:
    """Return the distinct `LoadedAt` years in ascending order."""
    return sorted(
        row[0] for row in deliveries.select(F.year("LoadedAt")).distinct().collect()
    )


def loaded_in_year_range(
    first_year: int | None = None, last_year: int | None = None
) -> Column:
    """Return a `LoadedAt` predicate for an inclusive year range that lets Parquet scans skip files and row groups."""
    start = (
        "true"
        if first_year is None
        else f"LoadedAt >= TIMESTAMP_NTZ'{first_year:04d}-01-01'"
    )
    end = (
        "true"
        if last_year is None
        else f"LoadedAt < TIMESTAMP_NTZ'{last_year + 1:04d}-01-01'"
    )
    return F.expr(f"{start} AND {end}")


def append_load(
    fact_table: VersionedTable,
    load_name: str,
    internet_df: DataFrame,
    reseller_df: DataFrame,
    whole_files: bool = False,
) -> Commit | None:
    """Clean a batch of raw order lines and append it to the unified fact table, continuing the `VendaKey` sequence.

    Each row records its load name in the `load` column. Earlier loads are neither read nor modified. Set
    `whole_files` when the inputs are unfiltered files to assign keys without materializing them first.
    Returns None if the load was already committed.
    """
    if fact_table.has_load(load_name):
        log.info("Load %s is already in the fact; skipped", load_name)
        return None
    latest_commit = fact_table.latest()
    first_key = latest_commit.rows + 1 if latest_commit else 1
    raw_dfs = (df.drop(*INGESTION_COLUMNS) for df in (internet_df, reseller_df))
    keyed_df = union_channels_with_keys(*raw_dfs, first_key, whole_files)
    return fact_table.append(
        build_unified_fact(keyed_df).withColumn("load", F.lit(load_name)), load_name
    )


def summarize_loads(fact_table: VersionedTable) -> DataFrame:
    """Return line count, revenue, profit and key range per load and channel for a table written by `append_load`."""
    grouped = fact_table.read().groupBy("load", "Canal")
    return grouped.agg(
        F.expr("count(*) AS line_count"),
        total("SalesAmount").alias("revenue"),
        total("Lucro").alias("profit"),
        F.expr("min(VendaKey) AS first_key"),
        F.expr("max(VendaKey) AS last_key"),
    )


def current_lines_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table with one row per order line.

    It is partitioned by load month because most revisions arrive soon after the original line.
    """
    return VersionedTable(
        spark,
        path,
        keys=LINE_KEYS,
        partition_by="year(LoadedAt) * 100 + month(LoadedAt)",
    )


def is_new_or_updated() -> Column:
    """Return a predicate for `VersionedTable.match` rows that are new or newer than the stored version."""
    return F.isnull("stored") | (
        F.struct(*VERSION) > F.struct(*(f"stored.{name}" for name in VERSION))
    )


def merge_load(
    table: VersionedTable, load_name: str, deliveries: DataFrame
) -> Commit | None:
    """Upsert one load into a `current_lines_table`. Loads can be applied in any order.

    Returns the commit with inserted and updated row counts, or None if the load was already committed.
    """
    if table.has_load(load_name):
        log.info("Load %s is already merged; skipped", load_name)
        return None
    measures = (f"coalesce({measure}, 0) AS {measure}" for measure in CURRENT_MEASURES)
    incoming_df = current_versions(
        deliveries.selectExpr(*LINE_KEYS, *VERSION, *CURRENT_KEYS, *measures)
    )
    if table.latest() is None:
        return table.append(incoming_df, load_name)
    return table.upsert(
        table.match(checkpointed(incoming_df), VERSION).filter(is_new_or_updated()),
        load_name,
    )
