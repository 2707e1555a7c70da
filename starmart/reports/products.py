"""Product-level reports. Sales are aggregated by product before any join to avoid skew from best sellers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import CHANNEL_NAMES
from starmart.functions.dates import date_from_key
from starmart.functions.money import cast_money_total, percentage, total
from starmart.operators.marts import revenue_by

_ORDER_BY_REVENUE_DESC = "ORDER BY Receita DESC, ProdutoKey"


def top_products(sales: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by descending revenue, with their share of total product revenue."""
    revenue = revenue_by(sales)
    top_ranked = (
        revenue.orderBy(F.desc("Receita"), "ProdutoKey")
        .limit(count)
        .selectExpr(
            "*", f"row_number() OVER ({_ORDER_BY_REVENUE_DESC}) AS revenue_rank"
        )
        .withColumn("whole", revenue.agg(F.sum("Receita")).scalar())
    )
    # Broadcast only the top product keys to filter the product dimension without shuffling it.
    product_details = products.join(
        F.broadcast(top_ranked.select("ProdutoKey")), "ProdutoKey", "left_semi"
    )
    enriched = top_ranked.join(product_details, "ProdutoKey", "left")
    return enriched.select(
        "revenue_rank",
        "ProdutoKey",
        "NomeProduto",
        "Categoria",
        F.expr("Receita AS revenue"),
        percentage("Receita", "whole").alias("share_pct"),
    ).orderBy("revenue_rank")


def get_top_products_by_territory(
    sales: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue per territory and year, with their share of that revenue.

    Spark applies the rank limit before and after the shuffle, so a large territory shuffles only each task's top rows.
    """
    group_cols = ["TerritorioKey", "Ano"]
    revenue = revenue_by(
        sales.filter("Ano IS NOT NULL AND TerritorioKey IS NOT NULL"), by=group_cols
    )
    return (
        revenue.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY TerritorioKey, Ano {_ORDER_BY_REVENUE_DESC}) AS revenue_rank",
        )
        .filter(f"revenue_rank <= {count}")
        .join(
            revenue.groupBy(*group_cols).agg(total("Receita").alias("whole")),
            group_cols,
        )
        .join(products.select("ProdutoKey", "NomeProduto"), "ProdutoKey", "left")
        .select(
            *group_cols,
            "revenue_rank",
            "ProdutoKey",
            "NomeProduto",
            F.expr("Receita AS revenue"),
            percentage("Receita", "whole").alias("share_pct"),
        )
    )


def find_unsold_products(
    sales: DataFrame, products: DataFrame, since: date
) -> DataFrame:
    """Return current products with no sales on or after `since`, along with their historical sales totals."""
    sales_history = sales.groupBy("ProdutoKey").agg(
        F.expr("count(*) AS lines"),
        total("Receita").alias("revenue"),
        F.expr("max(DataPedido) AS last_sale"),
    )
    return (
        products.filter("StatusProduto = 'Current'")
        .join(sales_history, "ProdutoKey", "left")
        .filter(f"last_sale IS NULL OR last_sale < DATE'{since}'")
        .select(
            "ProdutoKey",
            "NomeProduto",
            F.expr("coalesce(lines, 0) AS line_count"),
            cast_money_total("coalesce(revenue, 0)").alias("revenue"),
            "last_sale",
        )
    )


def compute_channel_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare actual margin per channel with list-price margin for each product in `products` that has sales."""
    channel_filters = {name.lower(): f"Canal = '{name}'" for name in CHANNEL_NAMES}
    product_totals = sales.groupBy("ProdutoKey").agg(
        *(
            total("Receita", where=predicate).alias(f"{channel}_revenue")
            for channel, predicate in channel_filters.items()
        ),
        *(
            total("Lucro", where=predicate).alias(f"{channel}_profit")
            for channel, predicate in channel_filters.items()
        ),
        F.expr("count_if(Receita > 0 AND Lucro < 0) AS below_cost_lines"),
    )
    return product_totals.join(products, "ProdutoKey").select(
        "ProdutoKey",
        *(f"{channel}_revenue" for channel in channel_filters),
        *(
            percentage(f"{channel}_profit", f"{channel}_revenue").alias(
                f"{channel}_margin_pct"
            )
            for channel in channel_filters
        ),
        "MargemPotencial_Pct",
        "below_cost_lines",
    )


def build_cost_history(raw_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's standard cost.

    `valid_to` is exclusive, and null for the latest version. Requires raw lines because cleaning replaces null
    costs with 0. Uses each day's maximum cost, so the window input has one row per product and day.
    """
    daily_costs = (
        raw_lines.filter("ProductKey IS NOT NULL AND ProductStandardCost IS NOT NULL")
        .withColumn("valid_from", date_from_key("OrderDateKey"))
        .filter("valid_from IS NOT NULL")
        .groupBy("ProductKey", "valid_from")
        .agg(F.expr("max(ProductStandardCost) AS standard_cost"))
    )
    product_window = "OVER (PARTITION BY ProductKey ORDER BY valid_from)"
    changes = daily_costs.selectExpr(
        "*", f"lag(standard_cost) {product_window} AS before"
    ).filter("NOT standard_cost <=> before")
    return changes.selectExpr(
        "ProductKey AS ProdutoKey",
        f"row_number() {product_window} AS version_number",
        "standard_cost",
        "valid_from",
        f"lead(valid_from) {product_window} AS valid_to",
    )
