"""Profiling and logging of missing values."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import CHANNEL_NAMES
from starmart.functions.money import total
from starmart.operators.tables import union_by_name, add_placeholder_rows
from starmart.sources.schemas import MEASURES

log = logging.getLogger(__name__)

ANY_MEASURE_MISSING = " OR ".join(f"{measure} IS NULL" for measure in MEASURES)
_MISSING_MEASURE_COUNT = " + ".join(f"int({measure} IS NULL)" for measure in MEASURES)


def missing_count_exprs(table: DataFrame) -> dict[str, str]:
    """Map each column to a SQL aggregate expression that counts its nulls and NaNs."""
    return {
        name: f"count(*) - count({f'nanvl(`{name}`, NULL)' if dtype in ('double', 'float') else f'`{name}`'})"
        for name, dtype in table.dtypes
    }


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with missing values, scanning each table once."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        count_exprs = missing_count_exprs(table)
        counts_by_column = F.map_from_arrays(
            F.lit(list(count_exprs)),
            F.expr(f"array({', '.join(count_exprs.values())})"),
        )
        return table.select(F.lit(name), counts_by_column, F.count("*")).toDF(
            "table_name", "by_column", "row_count"
        )

    profiles_df = union_by_name(
        profile_table(name, table) for name, table in tables.items()
    )
    return (
        profiles_df.selectExpr(
            "table_name", "explode(by_column) AS (column_name, null_count)", "row_count"
        )
        .filter("null_count > 0")
        .selectExpr("*", "100D * null_count / row_count AS null_pct")
    )


def count_imputed_cells(raw_lines: DataFrame) -> DataFrame:
    """Count the null values that cleaning fills with 0 and sum the affected revenue, per channel and measure."""
    null_flags_df = raw_lines.filter(ANY_MEASURE_MISSING).selectExpr(
        "Canal",
        "SalesAmount AS revenue",
        *(f"{measure} IS NULL AS {measure}" for measure in MEASURES),
    )
    unpivoted_df = null_flags_df.unpivot(
        ["Canal", "revenue"], list(MEASURES), "measure_name", "is_filled"
    )
    return (
        add_placeholder_rows(unpivoted_df, Canal=CHANNEL_NAMES, measure_name=MEASURES)
        .groupBy("Canal", "measure_name")
        .agg(
            F.expr("count_if(is_filled) AS filled_cells"),
            total("revenue", where="is_filled").alias("affected_revenue"),
            F.expr(
                "sum(count_if(is_filled)) OVER (PARTITION BY Canal) AS channel_filled_cells"
            ),
            F.expr("count(is_filled) AS channel_filled_rows"),
        )
    )


def log_nulls(table: str, rows: int, null_counts: Mapping[str, int]) -> None:
    """Log the columns with missing values, given the results of evaluating `missing_count_exprs`."""
    summary = ", ".join(
        f"{name} {count} ({count / rows:.1%})"
        for name, count in null_counts.items()
        if count
    )
    if summary:
        log.warning("%s: nulls left in %s", table, summary)
    else:
        log.info("%s: no nulls left", table)


def report_nulls(table: str, rows: DataFrame) -> dict[str, int]:
    """Count and log a table's missing values. Use this when there is no write to collect the counts from."""
    count_exprs = missing_count_exprs(rows)
    row_count, *counts = rows.selectExpr("count(*)", *count_exprs.values()).first()
    null_counts = dict(zip(count_exprs, counts))
    log_nulls(table, row_count, null_counts)
    return null_counts


def report_filled_measures(table: str, raw_lines: DataFrame) -> int:
    """Count the null measure values that cleaning fills with 0, and log a warning if there are any."""
    imputed_count = (
        raw_lines.filter(ANY_MEASURE_MISSING)
        .selectExpr(f"coalesce(sum({_MISSING_MEASURE_COUNT}), 0)")
        .first()[0]
    )
    if imputed_count:
        log.warning("%s: filled %d missing measures with 0", table, imputed_count)
    return imputed_count
