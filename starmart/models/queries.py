"""Query entry points for the models. The target `year` is held out and defaults to the last reporting year.

`folder` is either a refreshed warehouse or a directory of source tables. `source_dir` must be the latter,
because those queries read data that a refresh does not persist.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.models import (
    anomalies,
    categories,
    demand,
    forecast,
    insights,
    recommend,
    retention,
    segments,
)
from starmart.operators.extract import REPORTING_YEARS
from starmart.sources.scratch import checkpointed
from starmart.views import SourceViews, get_views

log = logging.getLogger(__name__)

FIRST_YEAR, LAST_YEAR = REPORTING_YEARS


def revenue_forecast(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Forecast monthly revenue by channel and territory. Log its error and that of a seasonal naive baseline."""
    predictions = checkpointed(
        forecast.forecast_revenue(get_views(spark, folder).sales, first_year, year)
    )
    log.info(
        "Absolute error: forecast %.2f, repeating last year %.2f",
        *forecast.forecast_errors(predictions),
    )
    return predictions


def seasonal_factor_fit(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate quarterly demand factors per channel, controlling for buyer base growth."""
    return demand.seasonal_factors(
        get_views(spark, folder).sales, first_year, last_year
    )


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the price elasticity of consumer demand per subcategory from discounts."""
    views = SourceViews.of(spark, source_dir)
    return demand.price_elasticity(views.sales, views.source.read("product"))


def customer_segments(spark: SparkSession, folder: str, count: int = 4) -> DataFrame:
    """Cluster consumers into segments. Log each segment's size and feature means."""
    views = get_views(spark, folder)
    segmented = segments.segment_customers(
        views.sales, views.raw("dim_customer"), count
    )
    for profile in sorted(segments.segment_profiles(segmented).collect()):
        log.info("Segment profile: %s", profile.asDict())
    return segmented.select("ClienteKey", "revenue", "segment")


def repeat_purchase_model(
    spark: SparkSession, folder: str, year: int = LAST_YEAR
) -> DataFrame:
    """Predict each existing consumer's probability of buying again in `year`. Log the evaluation metrics."""
    predictions = retention.predict_repeat_purchase(
        get_views(spark, folder).sales, year
    )
    log.info(
        "Repeat purchases in %d: %s",
        year,
        retention.evaluate_predictions(predictions).asDict(),
    )
    return predictions


def product_recommendations(
    spark: SparkSession, folder: str, year: int = LAST_YEAR, count: int = 10
) -> DataFrame:
    """Recommend products that each consumer had not purchased before `year`."""
    return recommend.recommend(
        get_views(spark, folder).sales.filter(f"Ano < {year}"), count
    )


def product_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for every product. Log the held-out accuracy on products with a known category."""
    products = get_views(spark, folder).raw("dim_product")
    suggestions = checkpointed(categories.suggest_categories(products))
    log.info(
        "Held-out category suggestions: %s",
        categories.held_out_accuracy(suggestions).asDict(),
    )
    return suggestions


def unusual_sales_lines(
    spark: SparkSession, folder: str, threshold: float = 5.0
) -> DataFrame:
    """Order lines whose amount, margin, price or quantity is far from normal."""
    views = get_views(spark, folder)
    return anomalies.detect_anomalies(views.raw_lines, views.products, threshold)


def revenue_insights(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR + 1,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the ten findings per year that best explain the year-over-year revenue change."""
    views = get_views(spark, folder)
    return insights.revenue_insights(
        views.sales,
        views.products,
        views.customers,
        views.resellers,
        views.territories,
        first_year,
        last_year,
    )
