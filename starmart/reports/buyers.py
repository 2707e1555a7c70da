"""Reports on consumers and resellers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import INTERNET, RESELLER
from starmart.functions.money import percentage, safe_divide, total
from starmart.operators.joins import lookup
from starmart.operators.ordered import exact_quantiles, running_totals
from starmart.operators.tables import union_by_name
from starmart.sources.scratch import checkpointed


def filter_consumer_lines(sales: DataFrame) -> DataFrame:
    """Return Internet sales lines with a non-null customer key."""
    return sales.filter(f"Canal = '{INTERNET.name}' AND ClienteKey IS NOT NULL")


def income_band_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customer, buyer and order counts, revenue and profit by country and income band.

    Revenue and profit are pre-aggregated by customer before the join. Order counts cannot be: an order's
    lines may reference several customers, and the order must count once in each of their segments.
    """
    segment_cols = ["Pais", "FaixaRenda"]
    customer_segments = customers.select("ClienteKey", *segment_cols)
    lines = filter_consumer_lines(sales)
    customer_totals = lines.groupBy("ClienteKey").agg(
        total("Receita").alias("revenue"), total("Lucro").alias("profit")
    )
    order_counts = (
        lookup(
            lines.select("ClienteKey", "NumeroPedido"),
            customer_segments.selectExpr("*", "true AS listed"),
            "ClienteKey",
        )
        .filter("listed")
        .groupBy(*segment_cols)
        .agg(F.expr("count(DISTINCT NumeroPedido) AS orders"))
    )
    return (
        union_by_name(
            [
                customer_segments.join(customer_totals, "ClienteKey", "left"),
                order_counts,
            ]
        )
        .groupBy(*segment_cols)
        .agg(
            F.expr("count(ClienteKey) AS customer_count"),
            F.expr("count(revenue) AS buyer_count"),
            F.expr("coalesce(sum(orders), 0) AS order_count"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            safe_divide("sum(revenue)", "count(revenue)").alias("revenue_per_buyer"),
        )
    )


def reseller_scorecard(sales: DataFrame, resellers: DataFrame) -> DataFrame:
    """Return each reseller's volume and margin, its business type's margin and its revenue rank within that type."""
    lines = sales.filter(f"Canal = '{RESELLER.name}'").withColumnRenamed(
        "ClienteKey", "RevendedorKey"
    )
    reseller_totals = lines.groupBy("RevendedorKey").agg(
        F.expr("count(DISTINCT NumeroPedido) AS order_count"),
        total("Receita").alias("revenue"),
        total("Lucro").alias("profit"),
    )
    product_counts = lines.groupBy("RevendedorKey").agg(
        F.expr("count(DISTINCT ProdutoKey) AS product_count")
    )
    reseller_metrics = (
        resellers.select("RevendedorKey", "TipoNegocio")
        .join(reseller_totals, "RevendedorKey", "left")
        .join(product_counts, "RevendedorKey", "left")
        .fillna(0)
    )
    ranked = running_totals(
        reseller_metrics,
        "revenue",
        [F.desc("revenue"), "RevendedorKey"],
        ["TipoNegocio"],
        ["profit"],
    )
    return ranked.select(
        "RevendedorKey",
        "TipoNegocio",
        "order_count",
        "product_count",
        "revenue",
        "profit",
        percentage("profit", "revenue").alias("margin_pct"),
        percentage("group_profit", "group_total").alias("type_margin_pct"),
        F.expr("position AS type_rank"),
    )


def compute_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly buyer retention and revenue by channel and cohort (month of first purchase)."""
    monthly_activity = (
        sales.filter("ClienteKey IS NOT NULL AND Ano IS NOT NULL")
        .groupBy("Canal", "ClienteKey", F.expr("Ano * 12 + Mes - 1 AS month"))
        .agg(total("Receita").alias("revenue"))
    )
    cohort_activity = (
        monthly_activity.selectExpr(
            "*", "min(month) OVER (PARTITION BY Canal, ClienteKey) AS cohort"
        )
        .groupBy("Canal", "cohort", "month")
        .agg(F.expr("count(*) AS active_buyers"), total("revenue").alias("revenue"))
    )
    # Every buyer in a cohort is active in its first month, so the maximum active count is the cohort size.
    return cohort_activity.selectExpr(
        "*", "max(active_buyers) OVER (PARTITION BY Canal, cohort) AS cohort_size"
    ).select(
        "Canal",
        F.expr("make_date(int(cohort div 12), cohort % 12 + 1, 1) AS cohort_month"),
        F.expr("month - cohort AS months_since"),
        "cohort_size",
        "active_buyers",
        percentage("active_buyers", "cohort_size").alias("retention_pct"),
        "revenue",
    )


def compute_rfm_scores(sales: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each consumer from 1 to `levels` on recency, frequency and monetary value of orders before `as_of`.

    A score is 1 plus the number of exact quantile boundaries the metric exceeds, so equal values get equal
    scores. Recency is negated so that higher is better. Only the boundaries are collected to the driver.
    """
    consumer_metrics = checkpointed(
        filter_consumer_lines(sales)
        .filter(f"DataPedido < DATE'{as_of}'")
        .groupBy("ClienteKey")
        .agg(
            F.expr(f"datediff(DATE'{as_of}', max(DataPedido)) AS recency_days"),
            F.expr("count(DISTINCT NumeroPedido) AS order_count"),
            total("Receita").alias("revenue"),
        )
    )
    metric_exprs = {
        "recency_score": "-recency_days",
        "frequency_score": "order_count",
        "monetary_score": "revenue",
    }
    metric_values = (
        consumer_metrics.selectExpr(*metric_exprs.values())
        .toDF(*metric_exprs)
        .unpivot([], list(metric_exprs), "score", "value")
    )
    boundaries = exact_quantiles(
        metric_values.groupBy("score", "value").count(), levels, ["score"]
    ).collect()
    scores = dict.fromkeys(metric_exprs, F.lit(1))
    for score_name, _, boundary in boundaries:
        scores[score_name] += (F.expr(metric_exprs[score_name]) > boundary).cast("int")
    return consumer_metrics.withColumns(scores)
