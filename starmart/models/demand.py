"""Demand models: seasonality and price elasticity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.channels import INTERNET
from starmart.functions.dates import in_year_range
from starmart.functions.money import total
from starmart.operators.joins import lookup


def seasonal_factors(
    sales: DataFrame, first_year: int, last_year: int, iterations: int = 20
) -> DataFrame:
    """Estimate quarterly demand factors per channel, controlling for buyer base growth. The factors average 1.

    A buyer is active from their first quarter to their last, with spend modelled as a buyer-specific level
    times the quarter's factor. Levels and factors are fitted by alternating updates. Buyers with the same
    active span affect the fit only through their total revenue, so every iteration runs on one array of
    quarters and one of spans, regardless of the number of buyers.
    """
    lines = (
        sales.filter(in_year_range(first_year, last_year))
        .filter("Receita > 0 AND ClienteKey IS NOT NULL")
        .selectExpr(
            "Canal", "ClienteKey", "Ano * 4 + Trimestre - 1 AS period", "Receita"
        )
    )
    quarters = (
        lines.groupBy("Canal", "period")
        .agg(total("Receita").alias("revenue"))
        .groupBy("Canal")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(period AS since, period AS until, revenue))) AS quarters"
            )
        )
    )
    spans = (
        lines.groupBy("Canal", "ClienteKey")
        .agg(
            F.expr("min(period) AS since"),
            F.expr("max(period) AS until"),
            total("Receita").alias("revenue"),
        )
        .groupBy("Canal", "since", "until")
        .agg(total("revenue").alias("revenue"), F.expr("count(*) AS buyers"))
        .groupBy("Canal")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(since, until, revenue, buyers))) AS spans"
            )
        )
    )

    def update_estimates(estimates: Column, step: Column) -> Column:
        levels = _fit_side("spans", "quarters", estimates)
        factors = _fit_side("quarters", "spans", estimates)
        return F.when(step % 2 == 1, levels).otherwise(factors)

    fit = F.aggregate(
        F.expr(f"sequence(1, {2 * iterations})"),
        F.expr("array_repeat(1D, size(quarters))"),
        update_estimates,
    )
    fitted = quarters.join(spans, "Canal").select(
        "*", F.posexplode(fit).alias("n", "factor")
    )
    return fitted.selectExpr("*", "quarters[n] AS own").select(
        "Canal",
        F.expr("int(own.since div 4) AS Ano"),
        F.expr("own.since % 4 + 1 AS Trimestre"),
        "own.revenue",
        _sum_overlapping(F.col("own"), "spans", F.col("spans.buyers"))
        .cast("bigint")
        .alias("buyer_count"),
        F.expr("factor / avg(factor) OVER (PARTITION BY Canal) AS demand_factor"),
    )


def _fit_side(target_col: str, fixed_col: str, fixed_values: Column) -> Column:
    """Fit a coefficient to the revenue of each quarter or span in `target_col`, holding `fixed_values` constant."""
    return F.transform(
        target_col,
        lambda target: target.revenue
        / _sum_overlapping(target, fixed_col, fixed_values),
    )


def _sum_overlapping(target: Column, intervals_col: str, values: Column) -> Column:
    """Sum the `values` of the intervals in `intervals_col` that overlap `target` by at least one quarter."""

    def value_if_overlapping(interval: Column, value: Column) -> Column:
        return F.when(
            (interval.since <= target.until) & (target.since <= interval.until), value
        ).otherwise(0)

    return F.aggregate(
        F.zip_with(intervals_col, values, value_if_overlapping),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def price_elasticity(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price paid per subcategory, using consumer lines.

    The price paid is relative to the undiscounted price. The coefficients are null when all lines have
    the same discount. `catalogue` is the source product table, which also includes unlisted subcategories.
    """
    lines = (
        sales.filter(
            f"Canal = '{INTERNET.name}' AND Quantidade > 0 AND PrecoUnitario > 0 AND Desconto >= 0"
        )
        .selectExpr(
            "ProdutoKey",
            "Quantidade",
            "Desconto",
            "PrecoUnitario * Quantidade AS gross",
        )
        .filter("Desconto < gross")
        .selectExpr(
            "ProdutoKey",
            "ln(double(gross - Desconto) / double(gross)) AS x",
            "ln(Quantidade) AS y",
        )
    )
    subcategories = catalogue.selectExpr(
        "ProductKey AS ProdutoKey", "ProductSubcategoryKey"
    )
    price_varies = "max(x) - min(x) >= 1e-9"
    return (
        lookup(lines, subcategories, "ProdutoKey")
        .filter("ProductSubcategoryKey IS NOT NULL")
        .groupBy("ProductSubcategoryKey")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"if({price_varies}, regr_slope(y, x), NULL) AS elasticity"),
            F.expr(f"if({price_varies}, regr_intercept(y, x), NULL) AS intercept"),
        )
    )
