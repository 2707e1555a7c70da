"""Revenue trend reports. Sales are pre-aggregated by period, so window functions process one row per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import CHANNEL_NAMES, TOTAL
from starmart.functions.dates import in_years, in_year_range
from starmart.functions.money import cast_money_total, percentage, safe_divide, total
from starmart.operators.tables import add_total_channel, add_placeholder_rows


def compute_month_over_month(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue and month-over-month growth, per channel and overall.

    Growth is null when the previous calendar month has no sales.
    """
    channel_revenue = (
        sales.groupBy("Canal", "Ano", "Mes")
        .agg(total("Receita").alias("revenue"))
        .filter("Ano IS NOT NULL")
    )
    monthly_revenue = (
        add_total_channel(channel_revenue)
        .groupBy("Canal", "Ano", "Mes")
        .agg(total("revenue").alias("revenue"))
    )
    prior_month_window = "PARTITION BY Canal ORDER BY Ano * 12 + Mes RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return monthly_revenue.withColumn(
        "previous_revenue", F.expr(f"max(revenue) OVER ({prior_month_window})")
    ).withColumn(
        "growth_pct", percentage("revenue - previous_revenue", "previous_revenue")
    )


def period_growth(sales: DataFrame, base_year: int, end_year: int) -> DataFrame:
    """Compute revenue growth from `base_year` to `end_year`, per channel and overall."""
    yearly_revenue = (
        sales.filter(in_years(base_year, end_year))
        .groupBy("Canal", "Ano")
        .agg(total("Receita").alias("revenue"))
    )
    return (
        add_placeholder_rows(
            add_total_channel(yearly_revenue), Canal=[*CHANNEL_NAMES, TOTAL]
        )
        .groupBy("Canal")
        .agg(
            total("revenue", where=f"Ano = {base_year}").alias("base_revenue"),
            total("revenue", where=f"Ano = {end_year}").alias("end_revenue"),
        )
        .withColumn(
            "growth_pct", percentage("end_revenue - base_revenue", "base_revenue")
        )
    )


def summarize_fiscal_quarters(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and profit by channel and fiscal quarter, with year-to-date revenue and growth.

    `date_dim` must be the full source date dimension: the warehouse keeps only some calendar years, which would
    truncate fiscal years. Lines without a fiscal period are excluded. Growth is year over year for the same quarter.
    """
    fiscal_periods = date_dim.selectExpr(
        "DateKey AS TempoKey", "FiscalYear", "FiscalQuarter"
    ).dropna()
    quarterly_totals = (
        sales.groupBy("Canal", "TempoKey")
        .agg(
            F.expr("count(*) AS lines"),
            total("Receita").alias("revenue"),
            total("Lucro").alias("profit"),
        )
        .join(fiscal_periods, "TempoKey")
        .groupBy("Canal", "FiscalYear", "FiscalQuarter")
        .agg(
            F.expr("sum(lines) AS line_count"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
        )
    )
    ytd_window = "PARTITION BY Canal, FiscalYear ORDER BY FiscalQuarter"
    prior_year_window = "PARTITION BY Canal, FiscalQuarter ORDER BY FiscalYear RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    quarterly_metrics = quarterly_totals.withColumns(
        {
            "year_to_date": cast_money_total(f"sum(revenue) OVER ({ytd_window})"),
            "previous_revenue": F.expr(f"max(revenue) OVER ({prior_year_window})"),
        }
    )
    return quarterly_metrics.withColumn(
        "growth_pct", percentage("revenue - previous_revenue", "previous_revenue")
    )


def compute_daily_trend(
    sales: DataFrame, calendar: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute daily, year-to-date and moving average revenue per channel, zero-filling calendar days without sales."""
    date_spine = calendar.select(
        "TempoKey", "Ano", F.explode(F.lit(list(CHANNEL_NAMES))).alias("Canal")
    )
    in_calendar = F.col("TempoKey").between(
        *calendar.agg(F.min("TempoKey"), F.max("TempoKey")).first()
    )
    daily_revenue = (
        sales.filter(in_calendar)
        .groupBy("Canal", "TempoKey")
        .agg(total("Receita").alias("revenue"))
    )
    daily_series = date_spine.join(
        daily_revenue, ["Canal", "TempoKey"], "left"
    ).withColumn("revenue", cast_money_total("coalesce(revenue, 0)"))
    ytd_window = "(PARTITION BY Canal, Ano ORDER BY TempoKey)"
    rolling_window = (
        f"(PARTITION BY Canal ORDER BY TempoKey ROWS {window_days - 1} PRECEDING)"
    )
    with_moving_mean = daily_series.withColumn(
        "moving_mean",
        safe_divide(
            f"sum(revenue) OVER {rolling_window}", f"count(*) OVER {rolling_window}"
        ),
    )
    year_to_date = cast_money_total(f"sum(revenue) OVER {ytd_window}").alias(
        "year_to_date"
    )
    return with_moving_mean.select(
        "Canal", "TempoKey", "revenue", year_to_date, "moving_mean"
    )


def compute_seasonal_index(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the quarterly seasonal index by channel and category, where 1.0 is the year's average quarter.

    Only years with positive revenue in all four quarters are included. `peak_years` counts those in which
    the quarter had the highest revenue, including ties.
    """
    quarterly_revenue = (
        sales.filter("Ano IS NOT NULL")
        .groupBy("Canal", "Ano", "Trimestre", "ProdutoKey")
        .agg(total("Receita").alias("revenue"))
        .join(products.select("ProdutoKey", "Categoria"), "ProdutoKey", "left")
        .groupBy("Canal", "Categoria", "Ano", "Trimestre")
        .agg(total("revenue").alias("revenue"))
    )
    year_window = "OVER (PARTITION BY Canal, Categoria, Ano)"
    quarterly_metrics = quarterly_revenue.withColumns(
        {
            "complete": F.expr(f"count_if(revenue > 0) {year_window} = 4"),
            "share": safe_divide("revenue", f"sum(revenue) {year_window}"),
            "peak": F.expr(f"revenue = max(revenue) {year_window}"),
        }
    )
    return (
        quarterly_metrics.filter("complete")
        .groupBy("Canal", "Categoria", "Trimestre")
        .agg(
            F.expr("int(count(*)) AS year_count"),
            F.expr("avg(4 * share) AS season_index"),
            F.expr("int(count_if(peak)) AS peak_years"),
        )
    )


def growth_bridge(sales: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Decompose each channel's year-over-year revenue change into new product, lost product, volume and price effects.

    For products sold in both years, the volume effect is the change in units at the prior year's mean price,
    and the price effect is the remainder. Only lines with a product key and a positive quantity are included.
    """
    lines = sales.filter(in_year_range(first_year - 1, last_year)).filter(
        "ProdutoKey IS NOT NULL AND Quantidade > 0"
    )
    years = range(first_year - 1, last_year + 1)
    yearly_agg_exprs = (
        f"sum({measure}) FILTER (WHERE Ano = {year}) AS {prefix}{year}"
        for year in years
        for prefix, measure in [("r", "Receita"), ("q", "Quantidade")]
    )
    stack_args = ", ".join(
        f"{year}, r{year - 1}, q{year - 1}, r{year}, q{year}" for year in years[1:]
    )
    product_yoy = (
        lines.groupBy("Canal", "ProdutoKey")
        .agg(*map(F.expr, yearly_agg_exprs))
        .selectExpr(
            "Canal", f"stack({len(years) - 1}, {stack_args}) AS (Ano, r0, q0, r1, q1)"
        )
    )
    return (
        add_placeholder_rows(product_yoy, Canal=CHANNEL_NAMES, Ano=years[1:])
        .groupBy("Canal", "Ano")
        .agg(
            total("r0").alias("previous_revenue"),
            total("r1").alias("revenue"),
            total("r1", where="q0 IS NULL").alias("new_revenue"),
            total("r0", where="q1 IS NULL").alias("lost_revenue"),
            F.expr("coalesce(sum((q1 - q0) * double(r0) / q0), 0) AS volume_effect"),
            F.expr(
                "coalesce(sum(double(r1) - q1 * double(r0) / q0), 0) AS price_effect"
            ),
        )
    )


def find_revenue_drops(
    sales: DataFrame, first_year: int, last_year: int, threshold_pct: int = 70
) -> DataFrame:
    """Find runs of consecutive months with a year-over-year revenue drop, by channel and territory.

    A month qualifies if its revenue is at most `threshold_pct` percent of the same month a year earlier.
    """
    monthly_revenue = (
        sales.filter(in_year_range(first_year - 1, last_year))
        .filter("TerritorioKey IS NOT NULL")
        .groupBy("Canal", "TerritorioKey", "Ano", "Mes")
        .agg(total("Receita").alias("earlier"))
    )
    # Look ahead from the prior-year month so that months with no sales are also detected.
    month_window = "PARTITION BY Canal, TerritorioKey ORDER BY Ano * 12 + Mes"
    next_year_revenue = f"max(earlier) OVER ({month_window} RANGE BETWEEN 12 FOLLOWING AND 12 FOLLOWING)"
    drops = monthly_revenue.selectExpr(
        "*", f"coalesce({next_year_revenue}, 0) AS actual"
    ).filter(
        f"Ano < {last_year} AND earlier > 0 AND actual * 100 <= earlier * {threshold_pct}"
    )
    return (
        drops.selectExpr(
            "*", f"Ano * 12 + Mes - row_number() OVER ({month_window}) AS run"
        )
        .groupBy("Canal", "TerritorioKey", "run")
        .agg(
            F.expr("min(make_date(Ano + 1, Mes, 1)) AS first_month"),
            F.expr("max(make_date(Ano + 1, Mes, 1)) AS last_month"),
            F.expr("int(count(*)) AS month_count"),
            total("earlier - actual").alias("shortfall"),
        )
        .drop("run")
    )
