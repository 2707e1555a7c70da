"""Sketch aggregations over order lines. Each task emits one fixed-size sketch per group, regardless of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup


def monthly_summaries(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Return the line count and HyperLogLog sketches of buyers and orders per channel and month.

    A sketch takes at most 2 ** `precision` bytes; the default gives a standard error of 0.8%.
    """
    return (
        sales.filter("Ano IS NOT NULL")
        .groupBy("Canal", "Ano", "Mes")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"hll_sketch_agg(ClienteKey, {precision}) AS buyers"),
            # Hash the order number because the sketch ignores empty strings.
            F.expr(f"hll_sketch_agg(xxhash64(NumeroPedido), {precision}) AS orders"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate each channel's monthly, yearly and overall distinct buyers and orders from `monthly_summaries`.

    A month may have several summaries, such as one per load.
    """
    grouping_sets = [["Canal", "Ano", "Mes"], ["Canal", "Ano"], ["Canal"]]
    return summaries.groupingSets(grouping_sets, "Canal", "Ano", "Mes").agg(
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyer_estimate"),
        F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS order_estimate"),
    )


def estimate_margin_quantiles(
    sales: DataFrame, products: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of line margin per channel and category, within `rank_error`."""
    order_lines = lookup(
        sales, products.select("ProdutoKey", "Categoria"), "ProdutoKey"
    )
    quantiles = order_lines.groupBy("Canal", "Categoria").agg(
        F.expr("count(*) AS line_count"),
        F.expr(
            f"percentile_approx(Margem_Pct, array(0.05, 0.5, 0.95), {math.ceil(1 / rank_error)}) AS at"
        ),
    )
    return quantiles.selectExpr(
        "Canal",
        "Categoria",
        "line_count",
        "at[0] AS p05",
        "at[1] AS p50",
        "at[2] AS p95",
    )


def find_frequent_products(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products on at least `min_share` of a channel's order lines, and none below half that share.

    A frequent-items sketch tracking n products has an error below 3.5 / n of the line count. The sketch is
    sized for an error below 0.25 * `min_share`, and estimates are filtered at 0.75 * `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    top_products_by_channel = (
        sales.filter("ProdutoKey IS NOT NULL")
        .groupBy("Canal")
        .agg(
            F.expr("count(*) AS channel_lines"),
            F.expr(f"approx_top_k(ProdutoKey, {top_k}, {max_items_tracked}) AS top"),
        )
    )
    estimates = top_products_by_channel.selectExpr(
        "Canal", "inline(top) AS (ProdutoKey, line_estimate)", "channel_lines"
    )
    return estimates.filter(f"line_estimate >= {0.75 * min_share} * channel_lines")
