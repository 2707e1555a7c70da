"""Entry points for report queries. Periods default to the reporting years.

`folder` accepts a refreshed warehouse or a directory of source tables. `source_dir` must be the latter,
because those queries read data that a refresh does not persist.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.channels import RESELLER
from starmart.operators import marts
from starmart.operators.clean import clean_sales
from starmart.operators.extract import REPORTING_YEARS
from starmart.reports import (
    abc,
    baskets,
    buyers,
    dashboard,
    headline,
    operations,
    products,
    targets,
    trends,
)
from starmart.sources.catalog import publish_and_read
from starmart.views import SourceViews, get_views

FIRST_YEAR, LAST_YEAR = REPORTING_YEARS


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs to check after a load: line count, revenue, profit, mean margin and mean revenue per unit."""
    return headline.compute_sales_kpis(get_views(spark, folder).sales)


def channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit and mean margin by channel."""
    return headline.summarize_channels(get_views(spark, folder).sales)


def margin_and_order_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit margin and average order value, per channel and overall."""
    return headline.compute_margin_and_order_value(get_views(spark, folder).sales)


def margin_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Break down gross sales into discounts, refunds, cost, tax, freight and contribution by channel and year."""
    return headline.compute_margin_waterfall(get_views(spark, folder).sales)


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit and margin by product category."""
    views = get_views(spark, folder)
    return headline.compute_category_margin(views.sales, views.products)


def territory_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's revenue and its share of overall and territory group revenue."""
    views = get_views(spark, folder)
    return headline.compute_territory_revenue(views.sales, views.territories)


def _classify_products(spark: SparkSession, folder: str) -> DataFrame:
    return marts.classify_abc(marts.revenue_by(get_views(spark, folder).sales))


def abc_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ABC classification, and summarize each class from the published table."""
    return abc.summarize_classes(
        publish_and_read(_classify_products(spark, folder), marts.ABC_MART)
    )


def catalog_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ABC class's share of sold products and of revenue."""
    return abc.compute_class_shares(_classify_products(spark, folder))


def buyer_abc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ABC class of every consumer and reseller."""
    return abc.classify_buyers(get_views(spark, folder).sales)


def abc_migration(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR + 1,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return product transitions between ABC classes across consecutive reporting years."""
    return abc.compute_class_migration(
        get_views(spark, folder).sales, first_year, last_year
    )


def mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue and month-over-month growth."""
    return trends.compute_month_over_month(get_views(spark, folder).sales)


def period_growth(
    spark: SparkSession, folder: str, base_year: int = 2011, end_year: int = 2013
) -> DataFrame:
    """Return revenue growth from `base_year` to `end_year`."""
    return trends.period_growth(get_views(spark, folder).sales, base_year, end_year)


def fiscal_quarter_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales by channel and fiscal quarter, with fiscal year-to-date revenue and year-over-year growth."""
    views = SourceViews.of(spark, source_dir)
    return trends.summarize_fiscal_quarters(views.sales, views.source.read("date"))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for every calendar day, with a year-to-date total and a four-week moving average."""
    views = get_views(spark, folder)
    return trends.compute_daily_trend(views.sales, views.calendar)


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarterly seasonal index by channel and category."""
    views = get_views(spark, folder)
    return trends.compute_seasonal_index(views.sales, views.products)


def growth_bridge(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR + 1,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Decompose year-over-year revenue change into price, volume, new product and lost product effects."""
    return trends.growth_bridge(get_views(spark, folder).sales, first_year, last_year)


def revenue_drop_alerts(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR + 1,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Find runs of consecutive months in which a territory's revenue dropped sharply year over year."""
    return trends.find_revenue_drops(
        get_views(spark, folder).sales, first_year, last_year
    )


def target_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each channel's monthly revenue with its target."""
    views = SourceViews.of(spark, source_dir)
    return targets.target_vs_actual(views.sales, views.source.read("sales_target"))


def rep_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each sales rep's quarterly revenue with their target."""
    source = SourceViews.of(spark, source_dir).source
    lines = clean_sales(source.read(RESELLER.source_table), RESELLER)
    return targets.compute_rep_attainment(lines, source.read("sales_target"))


def top_products(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue."""
    views = get_views(spark, folder)
    return products.top_products(views.sales, views.products, count)


def top_products_by_territory(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue per territory and year."""
    views = get_views(spark, folder)
    return products.get_top_products_by_territory(views.sales, views.products, count)


def unsold_products(
    spark: SparkSession, folder: str, since: date = date(LAST_YEAR, 1, 1)
) -> DataFrame:
    """Return current products with no sales on or after `since`, including those that never sold."""
    views = get_views(spark, folder)
    return products.find_unsold_products(views.sales, views.products, since)


def product_channel_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's list-price margin with its actual margin per channel."""
    views = get_views(spark, folder)
    return products.compute_channel_margins(views.sales, views.products)


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild an SCD Type 2 history of each product's standard cost from its sales."""
    return products.build_cost_history(get_views(spark, folder).raw_lines)


def income_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer, buyer and order counts and consumer revenue by country and income band."""
    views = get_views(spark, folder)
    return buyers.income_band_sales(views.sales, views.customers)


def reseller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reseller's volume and margin, benchmarked against its business type."""
    views = get_views(spark, folder)
    return buyers.reseller_scorecard(views.sales, views.resellers)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and revenue over time for each monthly cohort of new buyers."""
    return buyers.compute_cohorts(get_views(spark, folder).sales)


def customer_rfm(
    spark: SparkSession, folder: str, as_of: date = date(LAST_YEAR + 1, 1, 1)
) -> DataFrame:
    """Return each consumer's recency, frequency and monetary (RFM) scores from orders before `as_of`."""
    return buyers.compute_rfm_scores(get_views(spark, folder).sales, as_of)


def promotion_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales and discounts within each promotion's date and quantity ranges."""
    views = get_views(spark, folder)
    return operations.compute_promotion_coverage(
        views.sales, views.trusted("dim_promotion")
    )


def shipping_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days from order to shipment by channel, territory and year."""
    return operations.shipping_lead_time(get_views(spark, folder).sales)


def sales_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the star schema into one wide table, publish it and read it back."""
    views = get_views(spark, folder)
    wide_table = dashboard.build_wide_table(
        views.sales, views.products, views.customers, views.resellers, views.territories
    )
    return publish_and_read(wide_table, "sales_wide")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish totals for every combination of year, channel, category and territory group, and read them back."""
    views = get_views(spark, folder)
    return publish_and_read(
        dashboard.sales_cube(views.sales, views.products, views.territories),
        "sales_cube",
    )


def basket_pairs(spark: SparkSession, folder: str, min_orders: int = 3) -> DataFrame:
    """Return product pairs bought together in each channel, with confidence and lift."""
    return baskets.basket_pairs(get_views(spark, folder).sales, min_orders)


def product_groups(
    spark: SparkSession, folder: str, min_orders: int = 3, min_share_pct: int = 10
) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.product_groups(
        get_views(spark, folder).sales, min_orders, min_share_pct
    )
