"""Reports comparing actual revenue with sales targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import CHANNEL_NAMES, RESELLER
from starmart.functions.money import cast_money_total, percentage, total
from starmart.operators.tables import union_by_name


def get_valid_targets(targets: DataFrame) -> DataFrame:
    """Return targets with a known channel, valid month and non-null year and amount, using star schema column names."""
    valid_targets = targets.filter(F.col("Channel").isin(*CHANNEL_NAMES)).filter(
        "CalendarYear IS NOT NULL AND MonthNumberOfYear >= 1 AND MonthNumberOfYear <= 12 AND TargetAmount IS NOT NULL"
    )
    return valid_targets.selectExpr(
        "Channel AS Canal",
        "EmployeeKey",
        "CalendarYear AS Ano",
        "int((MonthNumberOfYear + 2) div 3) AS Trimestre",
        "MonthNumberOfYear AS Mes",
        "TargetAmount",
    )


def target_vs_actual(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute revenue, target, gap and attainment for each channel and month that has sales or targets."""
    group_cols = ["Canal", "Ano", "Mes"]
    actuals = sales.filter("Ano IS NOT NULL").select(*group_cols, "Receita")
    return (
        union_by_name(
            [actuals, get_valid_targets(targets).select(*group_cols, "TargetAmount")]
        )
        .groupBy(*group_cols)
        .agg(
            total("Receita").alias("revenue"),
            cast_money_total("sum(TargetAmount)").alias("target_revenue"),
        )
        .withColumns(
            {
                "gap": cast_money_total("revenue - target_revenue"),
                "attainment_pct": percentage("revenue", "target_revenue"),
            }
        )
    )


def compute_rep_attainment(reseller_lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each sales rep's quarterly revenue, distinct reseller count, target and attainment.

    Requires cleaned reseller lines because the fact table does not include `EmployeeKey`.
    """
    group_cols = ["EmployeeKey", "Ano", "Trimestre"]
    actuals = reseller_lines.filter("Ano IS NOT NULL").select(
        *group_cols, "ResellerKey", "SalesAmount"
    )
    rep_targets = (
        get_valid_targets(targets)
        .filter(f"Canal = '{RESELLER.name}'")
        .select(*group_cols, "TargetAmount")
    )
    return (
        union_by_name([actuals, rep_targets])
        .filter("EmployeeKey IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            total("SalesAmount").alias("revenue"),
            F.expr("count(DISTINCT ResellerKey) AS reseller_count"),
            cast_money_total("sum(TargetAmount)").alias("target_revenue"),
        )
        .withColumn("attainment_pct", percentage("revenue", "target_revenue"))
    )
