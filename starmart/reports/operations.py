"""Reports on promotions and shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import safe_divide, total
from starmart.operators.tables import union_by_name


def compute_promotion_coverage(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate line counts, revenue, discount and profit within each trusted promotion's date and quantity ranges.

    A line counts towards every promotion it matches. A null end date or a `MaxQty` of 0 means no upper bound.
    Lines are pre-aggregated by day and quantity, then joined on year to limit the candidate promotions.
    """
    daily_totals = (
        sales.filter("Ano IS NOT NULL")
        .groupBy("Ano", "DataPedido", "Quantidade")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(Desconto > 0) AS discounted"),
            total("Receita").alias("revenue"),
            total("Desconto").alias("discount"),
            total("Lucro").alias("profit"),
        )
    )
    promotions_by_year = (
        promotions.selectExpr(
            "PromotionKey",
            "MinQty",
            "MaxQty",
            "date(StartDate) AS first_day",
            "coalesce(date(EndDate), DATE'9999-12-31') AS last_day",
        )
        .filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(year(first_day), year(last_day))) AS Ano")
    )
    matched_sales = daily_totals.join(promotions_by_year, "Ano").filter(
        "DataPedido >= first_day AND DataPedido <= last_day"
        " AND Quantidade >= MinQty AND (MaxQty = 0 OR Quantidade <= MaxQty)"
    )
    return (
        union_by_name([matched_sales, promotions.select("PromotionKey")])
        .groupBy("PromotionKey")
        .agg(
            F.expr("coalesce(sum(lines), 0) AS line_count"),
            F.expr("coalesce(sum(discounted), 0) AS discounted_lines"),
            *(total(name).alias(name) for name in ("revenue", "discount", "profit")),
        )
    )


def shipping_lead_time(sales: DataFrame) -> DataFrame:
    """Summarize days from order to shipment by channel, territory and year.

    Lines with no ship date, or one before the order date, are counted but excluded from the statistics.
    The median and 95th percentile are exact, computed from a histogram with one row per lead time in days.
    """
    group_cols = ["Canal", "TerritorioKey", "Ano"]
    histogram = (
        sales.filter("Ano IS NOT NULL")
        .groupBy(*group_cols, F.expr("datediff(DataEnvio, DataPedido) AS days"))
        .agg(F.expr("count(*) AS lines"))
        .selectExpr("*", "if(days >= 0, lines, 0) AS shipped")
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(shipped) OVER ({partition_clause} ORDER BY days) AS reached",
        f"sum(shipped) OVER ({partition_clause}) AS whole",
    )
    return cumulative.groupBy(*group_cols).agg(
        F.expr("sum(shipped) AS shipped_lines"),
        F.expr("sum(if(days IS NULL, lines, 0)) AS unshipped_lines"),
        F.expr("sum(if(days < 0, lines, 0)) AS early_lines"),
        safe_divide("sum(days * shipped)", "sum(shipped)").alias("mean_days"),
        F.expr(
            "min(days) FILTER (WHERE shipped > 0 AND reached * 100 >= whole * 50) AS median_days"
        ),
        F.expr(
            "min(days) FILTER (WHERE shipped > 0 AND reached * 100 >= whole * 95) AS p95_days"
        ),
    )
