"""Executive KPIs, overall and by channel, category and territory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import TOTAL
from starmart.functions.money import (
    cast_money_total,
    percentage,
    safe_divide,
    total,
    round_two_places,
)
from starmart.operators.star import build_channel_dimension
from starmart.operators.tables import add_total_channel, add_placeholder_rows


def compute_sales_kpis(sales: DataFrame) -> DataFrame:
    """Return one row with line count, revenue, profit and the unweighted means of line margin and revenue per unit."""
    return sales.agg(
        F.expr("count(*) AS line_count"),
        total("Receita").alias("Receita"),
        total("Lucro").alias("Lucro"),
        F.expr("avg(Margem_Pct) AS Margem_Pct"),
        F.expr("avg(TicketMedio) AS TicketMedio"),
    )


def summarize_channels(sales: DataFrame) -> DataFrame:
    """Return each channel's attributes with its revenue, profit and mean line margin, rounded to two decimals."""
    channels = build_channel_dimension(sales.sparkSession)
    channel_metrics = sales.groupBy("Canal").agg(
        round_two_places("sum(Receita)").alias("Receita"),
        round_two_places("sum(Lucro)").alias("Lucro"),
        round_two_places("avg(Margem_Pct)").alias("Margem_Pct"),
    )
    return channel_metrics.join(channels, "Canal", "left").select(
        *channels.columns, "Receita", "Lucro", "Margem_Pct"
    )


def compute_margin_and_order_value(sales: DataFrame) -> DataFrame:
    """Compute profit margin and average order value, per channel and overall.

    Each order belongs to one channel, so channel order counts can be summed without double counting.
    """
    channel_totals = sales.groupBy("Canal").agg(
        total("Receita").alias("revenue"),
        total("Lucro").alias("profit"),
        F.expr("count(DISTINCT NumeroPedido) AS orders"),
    )
    return (
        add_placeholder_rows(add_total_channel(channel_totals), Canal=[TOTAL])
        .groupBy("Canal")
        .agg(
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            percentage("sum(profit)", "sum(revenue)").alias("margin_pct"),
            F.expr("coalesce(sum(orders), 0) AS order_count"),
            safe_divide("sum(revenue)", "sum(orders)").alias("order_ticket"),
        )
    )


def compute_margin_waterfall(sales: DataFrame) -> DataFrame:
    """Compute the waterfall from gross sales to contribution margin by channel and year.

    `revenue = gross_sales - discount - refunds`, where refunds are lines with negative revenue.
    `profit = revenue - cost` and `contribution = profit - tax - freight`. Undated lines are grouped
    under a null year, so the totals reconcile with the headline KPIs.
    """
    yearly_totals = sales.groupBy("Canal", "Ano").agg(
        total("Receita + Desconto", where="Receita >= 0").alias("gross_sales"),
        total("Desconto", where="Receita >= 0").alias("discount"),
        total("-Receita", where="Receita < 0").alias("refunds"),
        total("Receita").alias("revenue"),
        total("CustoTotal").alias("cost"),
        cast_money_total("sum(Receita) - sum(CustoTotal)").alias("profit"),
        total("Imposto").alias("tax"),
        total("Frete").alias("freight"),
    )
    contribution_expr = "profit - tax - freight"
    return yearly_totals.withColumns(
        {
            "contribution": cast_money_total(contribution_expr),
            "contribution_pct": percentage(contribution_expr, "gross_sales"),
        }
    )


def compute_category_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line count, revenue, profit and margin by category. Lines matching no product get a null category."""
    product_totals = sales.groupBy("ProdutoKey").agg(
        F.expr("count(*) AS lines"),
        total("Receita").alias("revenue"),
        total("Lucro").alias("profit"),
    )
    return (
        product_totals.join(
            products.select("ProdutoKey", "Categoria"), "ProdutoKey", "left"
        )
        .groupBy("Categoria")
        .agg(
            F.expr("sum(lines) AS line_count"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            percentage("sum(profit)", "sum(revenue)").alias("margin_pct"),
        )
    )


def compute_territory_revenue(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Compute each region's revenue and its share of overall and territory group revenue."""
    region_revenue = (
        sales.groupBy("TerritorioKey")
        .agg(total("Receita").alias("revenue"))
        .join(territories, "TerritorioKey", "left")
        .groupBy("GrupoTerritorio", "Pais", "Regiao")
        .agg(total("revenue").alias("revenue"))
    )
    # The windows are cheap because their input has only one row per region.
    return region_revenue.withColumns(
        {
            "share_pct": percentage("revenue", "sum(revenue) OVER ()"),
            "group_share_pct": percentage(
                "revenue", "sum(revenue) OVER (PARTITION BY GrupoTerritorio)"
            ),
        }
    )
