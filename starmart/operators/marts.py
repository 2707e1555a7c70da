"""Data marts published alongside the star schema: the ABC curve and quarterly seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import year_quarter_label
from starmart.functions.labels import AbcThresholds, abc_class
from starmart.functions.money import percentage, total, round_two_places
from starmart.operators.ordered import running_totals

ABC_MART = "analytics_curva_abc"
SEASONALITY_MART = "analytics_sazonalidade"
QUARTER_KEYS = ("Ano", "Trimestre", "Canal")


def revenue_by(
    sales: DataFrame, key: str = "ProdutoKey", by: Sequence[str] = ()
) -> DataFrame:
    """Sum `Receita` for each non-null `key` within each group."""
    return (
        sales.filter(f"{key} IS NOT NULL")
        .groupBy(*by, key)
        .agg(total("Receita").alias("Receita"))
    )


def classify_abc(
    revenue: DataFrame,
    key: str = "ProdutoKey",
    by: Sequence[str] = (),
    limits: AbcThresholds = AbcThresholds(),
) -> DataFrame:
    """Rank the output of `revenue_by` within each group and add revenue share, cumulative share and ABC class.

    Ties are broken by ascending key. The cumulative share includes the current item, so an item
    that crosses a threshold falls in the next class.
    """
    ranked = running_totals(revenue, "Receita", [F.desc("Receita"), key], by)
    return ranked.select(
        *by,
        key,
        "Receita",
        percentage("Receita", "group_total").alias("Receita_Pct"),
        percentage("running_total", "group_total").alias("Receita_Pct_Acum"),
        abc_class("running_total", "group_total", limits).alias("Classe_ABC"),
        F.expr("position AS Rank"),
    )


def abc_curve(
    sales: DataFrame, products: DataFrame, limits: AbcThresholds = AbcThresholds()
) -> DataFrame:
    """Return each sold product's ABC class and labels. Labels are null for products missing from `products`."""
    product_labels = products.select(
        "ProdutoKey", "NomeProduto", "Categoria", "Subcategoria"
    )
    return classify_abc(revenue_by(sales), limits=limits).join(
        product_labels, "ProdutoKey", "left"
    )


def aggregate_quarterly_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate unrounded metrics by quarter and channel, excluding undated order lines.

    `QtdPedidos` counts lines, not orders. Ticket and margin are unweighted means over lines, not ratios of totals.
    """
    quarters = sales.groupBy(*QUARTER_KEYS).agg(
        total("Receita").alias("Receita"),
        total("Lucro").alias("Lucro"),
        F.expr("count(*) AS QtdPedidos"),
        F.expr("avg(TicketMedio) AS TicketMedio"),
        F.expr("avg(Margem_Pct) AS Margem_Pct"),
    )
    return quarters.filter("Ano IS NOT NULL")


def seasonality(sales: DataFrame) -> DataFrame:
    """Return quarterly metrics for dashboards, rounded to two decimals and labelled by period."""
    rounded = {
        name: round_two_places(name)
        for name in ("Receita", "Lucro", "TicketMedio", "Margem_Pct")
    }
    return aggregate_quarterly_metrics(sales).withColumns(
        {**rounded, "Periodo": year_quarter_label("Ano", "Trimestre")}
    )
