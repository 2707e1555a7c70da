"""Reports based on the ABC classification."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import in_year_range
from starmart.functions.labels import AbcThresholds
from starmart.functions.money import (
    percentage,
    rounded_percentage,
    total,
    round_two_places,
)
from starmart.operators.marts import classify_abc, revenue_by

log = logging.getLogger(__name__)

CLASS_METRICS = {
    **{f"products_{name}": f"count_if(Classe_ABC = '{name}')" for name in "ABC"},
    **{
        f"revenue_{name}": f"coalesce(sum(if(Classe_ABC = '{name}', Receita, NULL)), 0)"
        for name in "ABC"
    },
}


def summarize_classes(curve_df: DataFrame) -> DataFrame:
    """Return the product count, revenue and mean cumulative share for each ABC class, sorted by class."""
    summary_df = curve_df.groupBy("Classe_ABC").agg(
        F.expr("count(*) AS Produtos"),
        total("Receita").alias("Receita_Total"),
        F.expr("avg(Receita_Pct_Acum) AS Pct_Acumulado"),
    )
    return summary_df.orderBy("Classe_ABC")


def compute_class_shares(curve_df: DataFrame) -> DataFrame:
    """Compute each ABC class's share of the classified products and of their revenue."""
    class_totals_df = curve_df.groupBy("Classe_ABC").agg(
        F.expr("count(*) AS Produtos"), total("Receita").alias("revenue")
    )
    # Unpartitioned windows are safe here because there are at most three rows.
    return class_totals_df.selectExpr(
        "*", "sum(revenue) OVER () AS whole", "sum(Produtos) OVER () AS products"
    ).select(
        "Classe_ABC",
        "Produtos",
        percentage("Produtos", "products").alias("product_share_pct"),
        round_two_places("revenue").alias("Receita"),
        rounded_percentage("revenue", "whole").alias("Pct_Receita"),
    )


def log_class_metrics(metrics: Mapping[str, object]) -> None:
    """Log each class's product count, revenue and revenue share from the `CLASS_METRICS` collected during the ABC mart write."""
    total_revenue = sum(metrics[f"revenue_{name}"] for name in "ABC")
    for name in "ABC":
        revenue = metrics[f"revenue_{name}"]
        share = f"{revenue / total_revenue:.2%}" if total_revenue else "no share"
        log.info(
            "Class %s: %d products, revenue %.2f (%s)",
            name,
            metrics[f"products_{name}"],
            revenue,
            share,
        )


def classify_buyers(
    sales: DataFrame, limits: AbcThresholds = AbcThresholds()
) -> DataFrame:
    """Assign each buyer an ABC class within their channel."""
    classified_df = classify_abc(
        revenue_by(sales, "ClienteKey", ["Canal"]), "ClienteKey", ["Canal"], limits
    )
    return classified_df.selectExpr(
        "Canal",
        "ClienteKey",
        "Receita AS revenue",
        "Rank AS revenue_rank",
        "Receita_Pct_Acum AS cumulative_pct",
        "Classe_ABC",
    )


def compute_class_migration(
    sales: DataFrame,
    first_year: int,
    last_year: int,
    limits: AbcThresholds = AbcThresholds(),
) -> DataFrame:
    """Count products by year-over-year ABC class transition for each year in the range.

    Each year is classified independently. A product with no order lines in a year has the class `none`.
    """
    filtered_df = sales.filter(in_year_range(first_year - 1, last_year))
    yearly_classes_df = classify_abc(
        revenue_by(filtered_df, by=["Ano"]), by=["Ano"], limits=limits
    )
    transitions_df = (
        yearly_classes_df.selectExpr(
            "ProdutoKey",
            "Classe_ABC",
            "Receita",
            "posexplode(array(Ano, Ano + 1)) AS (age, Ano)",
        )
        .filter(f"Ano >= {first_year} AND Ano <= {last_year}")
        .groupBy("Ano", "ProdutoKey")
        .agg(
            F.expr(
                "coalesce(max(Classe_ABC) FILTER (WHERE age = 1), 'none') AS from_class"
            ),
            F.expr(
                "coalesce(max(Classe_ABC) FILTER (WHERE age = 0), 'none') AS to_class"
            ),
            total("Receita", where="age = 1").alias("previous_revenue"),
            total("Receita", where="age = 0").alias("revenue"),
        )
    )
    return transitions_df.groupBy("Ano", "from_class", "to_class").agg(
        F.expr("count(*) AS product_count"),
        total("previous_revenue").alias("previous_revenue"),
        total("revenue").alias("revenue"),
    )
