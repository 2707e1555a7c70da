"""One job per layer. Each job reads only the previous layer's output and overwrites its own tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.channels import CHANNEL_NAMES, CHANNELS, INTERNET, RESELLER
from starmart.functions.labels import AbcThresholds
from starmart.operators import clean, extract, marts, star
from starmart.operators.tables import create_literal_table
from starmart.quality.missing import (
    log_nulls,
    missing_count_exprs,
    report_filled_measures,
)
from starmart.reports.abc import CLASS_METRICS, log_class_metrics
from starmart.session import run_concurrently, map_concurrently
from starmart.sources.catalog import Database
from starmart.sources.layer import (
    ParquetLayer,
    StagedTable,
    TableWriteReport,
    get_max_rows_per_file,
)
from starmart.sources.schemas import MEASURES, Source

log = logging.getLogger(__name__)

RAW_FACT_TABLES = (INTERNET.raw_table, RESELLER.raw_table)
RAW_TABLES = tuple(extract.EXTRACTS)
TRUSTED_TABLES = (star.FACT_TABLE, *clean.DIMENSION_CLEANERS)
REFINED_TABLES = (
    *star.DIMENSIONS,
    star.CHANNEL_DIMENSION,
    star.FACT_TABLE,
    marts.ABC_MART,
    marts.SEASONALITY_MART,
)

# Fact table columns that are never null after cleaning.
_NON_NULL_COLUMNS = (
    "VendaKey",
    "Canal",
    *MEASURES,
    "Lucro",
    "Margem_Pct",
    "Ticket_Medio",
    "Receita_Liquida",
)


def format_error(error: Exception) -> str:
    """Format an exception as a single line for reporting."""
    return " ".join([f"{type(error).__name__}:", *str(error).strip().splitlines()[:2]])


def build_manifest(spark: SparkSession, reports: list[TableWriteReport]) -> DataFrame:
    """Convert a job's write reports to a DataFrame."""
    columns = {
        "table_name": "string",
        "status": "string",
        "row_count": "bigint",
        "error": "string",
    }
    return create_literal_table(
        spark,
        columns,
        [
            (report.table, report.status, report.rows, report.error)
            for report in reports
        ],
    )


def build_raw(
    source: Source,
    raw: ParquetLayer,
    extracts: Mapping[str, Callable[[Source], DataFrame]] = extract.EXTRACTS,
) -> list[TableWriteReport]:
    """Ingest every extract into the raw layer. A failed extract is reported without blocking the others.

    Its existing table is retained but has an earlier run ID, so the next stage rejects the layer.
    """
    run = uuid.uuid4().hex

    def ingest_table(table: str) -> TableWriteReport:
        try:
            df = extracts[table](source)
            return raw.write(
                df,
                table,
                run=run,
                rows_per_file=(
                    get_max_rows_per_file(df) if table in RAW_FACT_TABLES else None
                ),
            )
        except Exception as error:
            log.error("Could not extract %s: %s", table, format_error(error))
            return TableWriteReport(table, error=format_error(error))

    reports = map_concurrently(raw.spark, ingest_table, extracts)
    failed_tables = [report.table for report in reports if report.error]
    log.log(
        logging.WARNING if failed_tables else logging.INFO,
        "Extracted %d rows into %d tables; failed: %s",
        sum(report.rows or 0 for report in reports),
        len(reports) - len(failed_tables),
        ", ".join(failed_tables) or "none",
    )
    return reports


def write_trusted_dimension(
    cleaned_df: DataFrame, table: str, trusted: ParquetLayer, run: str | None = None
) -> TableWriteReport:
    """Write a trusted dimension and log its remaining null counts, which are also the report's metrics."""
    report = trusted.write(cleaned_df, table, missing_count_exprs(cleaned_df), run=run)
    log_nulls(table, report.rows, report.figures)
    return report


def store_unified_fact(
    internet: DataFrame,
    reseller: DataFrame,
    trusted: ParquetLayer,
    run: str | None = None,
) -> TableWriteReport:
    """Assign surrogate keys to both channels, clean them and write one fact table, without shuffling the rows.

    Both inputs must be complete Parquet tables. The report's metrics hold each channel's row count
    and its null counts, keyed as `<channel>.<column>`. Both are logged.
    """
    fact_df = clean.build_unified_fact(
        clean.union_channels_with_keys(internet, reseller, whole_files=True)
    )
    count_exprs = {name: f"count_if(Canal = '{name}')" for name in CHANNEL_NAMES}
    for channel in CHANNELS:
        for column in (
            name for name in fact_df.columns if name not in _NON_NULL_COLUMNS
        ):
            source_column = channel.buyer_column if column == "ClienteKey" else column
            count_exprs[f"{channel.name}.{source_column}"] = (
                f"count_if({column} IS NULL AND Canal = '{channel.name}')"
            )
    report, null_employee_count = run_concurrently(
        trusted.spark,
        partial(trusted.write, fact_df, star.FACT_TABLE, count_exprs, run=run),
        reseller.filter("EmployeeKey IS NULL").count,
    )
    metrics = {**report.figures, f"{RESELLER.name}.EmployeeKey": null_employee_count}
    for channel in CHANNELS:
        prefix = f"{channel.name}."
        null_counts = {
            name.removeprefix(prefix): count
            for name, count in metrics.items()
            if name.startswith(prefix)
        }
        log_nulls(channel.raw_table, metrics[channel.name], null_counts)
    log.info(
        "Unified %d lines: %s",
        report.rows,
        ", ".join(f"{metrics[name]} {name}" for name in CHANNEL_NAMES),
    )
    return replace(report, figures=metrics)


def build_trusted(
    raw: ParquetLayer,
    trusted: ParquetLayer,
    cleaners: Mapping[str, Callable[[DataFrame], DataFrame]] = clean.DIMENSION_CLEANERS,
) -> list[TableWriteReport]:
    """Write the unified fact table and cleaned dimensions. Nothing is written unless all raw tables are from the same run."""
    tables = raw.read_all([*RAW_FACT_TABLES, *cleaners])
    run = uuid.uuid4().hex

    def write_dimension(table: str) -> TableWriteReport:
        return write_trusted_dimension(
            cleaners[table](tables[table]), table, trusted, run
        )

    *reports, _ = run_concurrently(
        raw.spark,
        partial(
            store_unified_fact,
            tables[INTERNET.raw_table],
            tables[RESELLER.raw_table],
            trusted,
            run,
        ),
        *(partial(write_dimension, table) for table in cleaners),
        partial(report_filled_measures, RESELLER.raw_table, tables[RESELLER.raw_table]),
    )
    return reports


def publish_fact(trusted_fact_df: DataFrame, database: Database) -> TableWriteReport:
    """Publish the sales fact table, partitioned by year, and log its control totals."""
    return _commit_fact(_stage_fact(star.build_sales_fact(trusted_fact_df), database))


def build_refined(
    trusted: ParquetLayer, database: Database, limits: AbcThresholds = AbcThresholds()
) -> list[TableWriteReport]:
    """Publish the dimensions, fact table and marts in that order, so no table is newer than those it references.

    All nine tables are staged concurrently first. If any staging write fails, no published table changes.
    """
    spark = trusted.spark
    tables = trusted.read_all(
        [star.FACT_TABLE, *(spec.trusted_table for spec in star.DIMENSIONS.values())]
    )
    sales = star.build_sales_fact(tables[star.FACT_TABLE])

    def build_dimension(name: str) -> DataFrame:
        return star.DIMENSIONS[name].build(tables[star.DIMENSIONS[name].trusted_table])

    def stage_abc_mart() -> StagedTable:
        curve_df = marts.abc_curve(sales, build_dimension("dim_produto"), limits)
        return database.stage(curve_df, marts.ABC_MART, figures=CLASS_METRICS)

    def stage_dimension(name: str) -> StagedTable:
        return database.stage(build_dimension(name), name)

    staged_abc, staged_fact, staged_seasonality, *staged_dimensions = run_concurrently(
        spark,
        stage_abc_mart,
        partial(_stage_fact, sales, database),
        lambda: database.stage(marts.seasonality(sales), marts.SEASONALITY_MART),
        *(partial(stage_dimension, name) for name in star.DIMENSIONS),
        lambda: database.stage(
            star.build_channel_dimension(spark), star.CHANNEL_DIMENSION
        ),
    )
    reports = [
        *map_concurrently(spark, StagedTable.commit, staged_dimensions),
        _commit_fact(staged_fact),
    ]
    reports += map_concurrently(
        spark, StagedTable.commit, [staged_abc, staged_seasonality]
    )
    log_class_metrics(staged_abc.report.figures)
    return reports


def _stage_fact(sales: DataFrame, database: Database) -> StagedTable:
    total_exprs = {
        "revenue": "coalesce(sum(Receita), 0)",
        "profit": "coalesce(sum(Lucro), 0)",
    }
    return database.stage(
        sales, star.FACT_TABLE, partition_by=["Ano"], figures=total_exprs
    )


def _commit_fact(staged_fact: StagedTable) -> TableWriteReport:
    report = staged_fact.commit()
    totals = report.figures["revenue"], report.figures["profit"]
    log.info(
        "%s holds %d lines with revenue %s and profit %s",
        star.FACT_TABLE,
        report.rows,
        *totals,
    )
    return report
