"""Year-ahead monthly revenue forecasts by channel and territory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.dates import in_year_range
from starmart.functions.money import MONEY_TOTAL_TYPE, total
from starmart.sources.scratch import checkpointed


def forecast_revenue(sales: DataFrame, first_year: int, year: int) -> DataFrame:
    """Forecast each month of `year` from history since `first_year`, alongside actual and prior-year revenue.

    Monthly revenue for one territory is mostly noise, so each component is estimated at the grain with
    the most data: forecast = the channel's linear trend x the month's share of the channel x the
    territory's share of the channel. Sales in `year` are held out and do not affect the forecast.
    """
    monthly = checkpointed(
        sales.filter(in_year_range(first_year, year))
        .filter("TerritorioKey IS NOT NULL")
        .groupBy("Canal", "TerritorioKey", "Ano", "Mes")
        .agg(total("Receita").alias("revenue"))
    )
    history = monthly.filter(f"Ano < {year}")
    # The slope is undefined with a single year of history, so fall back to that year's revenue.
    trend = f"coalesce(regr_intercept(revenue, Ano - {year}), double(avg(revenue)))"
    levels = (
        history.groupBy("Canal", "Ano")
        .agg(total("revenue").alias("revenue"))
        .groupBy("Canal")
        .agg(F.expr(f"greatest({trend}, 0) AS level"))
    )
    observed = monthly.groupBy("Canal", "TerritorioKey", "Mes").agg(
        total("revenue", where=f"Ano = {year}").alias("actual"),
        total("revenue", where=f"Ano = {year - 1}").alias("prior"),
    )
    return (
        _revenue_shares(history, "TerritorioKey", "territory_share")
        .selectExpr("*", "explode(sequence(1, 12)) AS Mes")
        .join(levels, "Canal")
        .join(_revenue_shares(history, "Mes", "month_share"), ["Canal", "Mes"], "left")
        .join(observed, ["Canal", "TerritorioKey", "Mes"], "left")
        .selectExpr(
            "Canal",
            "TerritorioKey",
            "Mes",
            "bround(coalesce(level * month_share * territory_share, 0), 2) AS forecast_revenue",
            f"CAST(coalesce(actual, 0) AS {MONEY_TOTAL_TYPE}) AS actual_revenue",
            f"CAST(coalesce(prior, 0) AS {MONEY_TOTAL_TYPE}) AS prior_revenue",
        )
    )


def forecast_errors(forecast: DataFrame) -> Row:
    """Return the total absolute error of the `forecast` and of the seasonal naive baseline (`last_year`)."""
    return forecast.selectExpr(
        "coalesce(sum(abs(forecast_revenue - actual_revenue)), 0) AS forecast",
        "coalesce(double(sum(abs(prior_revenue - actual_revenue))), 0) AS last_year",
    ).first()


def _revenue_shares(monthly: DataFrame, key: str, output_col: str) -> DataFrame:
    """Compute each key's share of its channel's revenue. Negative totals are clamped to zero."""
    revenue_by_key = monthly.groupBy("Canal", key).agg(
        F.expr("greatest(sum(revenue), 0) AS earned")
    )
    return revenue_by_key.selectExpr(
        "Canal",
        key,
        f"try_divide(double(earned), double(sum(earned) OVER (PARTITION BY Canal))) AS {output_col}",
    )
