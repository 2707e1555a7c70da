"""Queries that run the incremental jobs by replaying a directory of source tables in arrival order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental import facts, restatement
from starmart.incremental.seasonality import QuarterlyMart
from starmart.operators.clean import clean_lines
from starmart.operators.star import build_sales_fact
from starmart.sources.scratch import create_scratch_dir
from starmart.views import SourceViews


def fact_upsert(
    spark: SparkSession, source_dir: str, yearly_from: int = 2014
) -> DataFrame:
    """Return the current version of each order line after an initial backfill and one upsert per load year."""
    deliveries = SourceViews.of(spark, source_dir).deliveries
    table = facts.current_lines_table(spark, create_scratch_dir(spark))
    facts.merge_load(
        table,
        "backlog",
        deliveries.filter(facts.loaded_in_year_range(last_year=yearly_from - 1)),
    )
    for year in facts.get_load_years(
        deliveries.filter(facts.loaded_in_year_range(first_year=yearly_from))
    ):
        facts.merge_load(
            table, str(year), deliveries.filter(facts.loaded_in_year_range(year, year))
        )
    return table.read()


def incremental_seasonality(
    spark: SparkSession, source_dir: str, update_from: date = date(2014, 7, 1)
) -> DataFrame:
    """Backfill the quarterly mart, then update it incrementally with order lines loaded since `update_from`."""
    deliveries = SourceViews.of(spark, source_dir).deliveries
    mart = QuarterlyMart(spark, create_scratch_dir(spark))
    backfill_filter = f"LoadedAt < TIMESTAMP_NTZ'{update_from}'"
    mart.apply(
        "backlog", build_sales_fact(clean_lines(deliveries.filter(backfill_filter)))
    )
    mart.apply(
        "update",
        build_sales_fact(clean_lines(deliveries.filter(f"NOT {backfill_filter}"))),
    )
    return mart.read()


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how late-arriving and revised order lines changed each month's revenue after month-end close."""
    return restatement.month_close_restatement(
        SourceViews.of(spark, source_dir).deliveries
    )


def arrival_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each channel's order lines and revenue loaded within N days of the order date."""
    return restatement.arrival_completeness(
        SourceViews.of(spark, source_dir).deliveries
    )
