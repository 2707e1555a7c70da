"""Approximate ABC classification from a revenue histogram, avoiding a global sort of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import AbcThresholds, abc_class
from starmart.functions.money import cast_money_total, total
from starmart.operators.marts import revenue_by
from starmart.operators.ordered import running_totals
from starmart.sources.scratch import checkpointed

# Each log-scale revenue bucket is about 1% wide, so all positive monetary amounts fit in fewer than 7,000 buckets.
_REVENUE_BUCKET_EXPR = "if(Receita > 0, floor(100 * ln(double(Receita))), -1000)"


def estimate_abc_classes(
    sales: DataFrame,
    tolerance_pct: float = 1,
    thresholds: AbcThresholds = AbcThresholds(),
) -> DataFrame:
    """Return the exact revenue and approximate ABC class of each product per channel.

    A product can be misclassified only if its cumulative share is within `tolerance_pct` percentage points
    of a threshold, and higher revenue never gives a worse class. If a channel's total revenue is not
    positive, all its products are class C.

    Products in the same revenue bucket share a class. They are ranked individually only if the bucket
    spans a threshold and its revenue share exceeds the tolerance, which can happen with many ties.
    """
    products = checkpointed(
        revenue_by(sales, by=["Canal"]).selectExpr(
            "*", f"{_REVENUE_BUCKET_EXPR} AS band"
        )
    )
    histogram = products.groupBy("Canal", "band").agg(total("Receita").alias("weight"))
    buckets = histogram.withColumns(
        {
            "above": cast_money_total(
                "sum(weight) OVER (PARTITION BY Canal ORDER BY band DESC) - weight"
            ),
            "whole": cast_money_total(
                "greatest(sum(weight) OVER (PARTITION BY Canal), 0)"
            ),
        }
    ).withColumns(
        {
            "opens_as": abc_class("above", "whole", thresholds),
            "Classe_ABC": abc_class("above + weight", "whole", thresholds),
        }
    )
    # Flag buckets that need exact ranking: they may contain products further from the threshold than the tolerance.
    buckets = checkpointed(
        buckets.selectExpr(
            "*",
            f"opens_as != Classe_ABC AND weight * 100 > whole * {tolerance_pct} AS heavy",
        )
    )
    bucketed_products = products.join(F.broadcast(buckets), ["Canal", "band"])
    classes = bucketed_products.filter("NOT heavy")
    if not buckets.filter("heavy").isEmpty():
        ranked = running_totals(
            bucketed_products.filter("heavy"),
            "Receita",
            [F.desc("Receita"), "ProdutoKey"],
            ["Canal", "band"],
        )
        exact_classes = ranked.withColumn(
            "Classe_ABC", abc_class("above + running_total", "whole", thresholds)
        )
        classes = classes.unionByName(exact_classes.select(*classes.columns))
    return classes.selectExpr("Canal", "ProdutoKey", "Receita AS revenue", "Classe_ABC")
