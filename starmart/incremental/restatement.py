"""Measure arrival delays and the restatement of closed months caused by late or revised order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.functions.money import cast_money_total, percentage, total
from starmart.operators.versions import LINE_KEYS, VERSION, current_versions

# Sentinel key that the source uses for unknown dates.
PLACEHOLDER_DATE_KEY = 19000101


def month_close_restatement(deliveries: DataFrame) -> DataFrame:
    """Compare each month's line count and revenue at month-end close with their current values.

    A version is valid from its arrival until it is superseded, so a single pass covers every close.
    Closes fall on month boundaries, so only a line's latest version per arrival month matters.
    Deduplicating to that version bounds the window partition size, even for frequently resent lines.
    """
    lines_df = deliveries.select(
        *LINE_KEYS,
        *VERSION,
        "SalesAmount",
        F.trunc(date_from_key("OrderDateKey"), "month").alias("month"),
        F.expr("trunc(date(LoadedAt), 'month') AS arrived"),
    )
    newer_versions_window = (
        f"PARTITION BY {', '.join(LINE_KEYS)} ORDER BY RevisionNumber DESC, arrived DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    monthly_df = current_versions(lines_df, within=["arrived"]).selectExpr(
        "*", f"min(arrived) OVER ({newer_versions_window}) AS beaten"
    )
    versions_df = monthly_df.selectExpr(
        "*",
        "arrived <= month AND (beaten IS NULL OR beaten > month) AS closed",
        "beaten IS NULL AS final",
    )
    return (
        versions_df.filter("month IS NOT NULL AND (closed OR final)")
        .groupBy("Canal", F.expr("year(month) AS Ano"), F.expr("month(month) AS Mes"))
        .agg(
            F.expr("count_if(closed) AS closed_lines"),
            F.expr("count_if(final) AS final_lines"),
            total("SalesAmount", where="closed").alias("closed_revenue"),
            total("SalesAmount", where="final").alias("final_revenue"),
        )
        .withColumn(
            "restated_revenue", cast_money_total("final_revenue - closed_revenue")
        )
    )


def arrival_completeness(
    deliveries: DataFrame, waits: Sequence[int] = (0, 1, 3, 7, 14, 30, 60, 90, 180)
) -> DataFrame:
    """Report each channel's order lines and revenue loaded within N days of the order date, for each N in `waits`.

    Use this to decide how long to keep a period open before reporting. Only a line's first arrival counts, so
    resends and revisions do not make it late. Lines with a missing or placeholder date have no delay and are excluded.
    """
    first_arrival = F.min(
        F.struct("LoadedAt", "RevisionNumber", "OrderDateKey", "SalesAmount")
    ).alias("first")
    arrivals_df = (
        deliveries.groupBy(F.xxhash64(*LINE_KEYS), *LINE_KEYS)
        .agg(first_arrival)
        .select("Canal", "first.*")
    )
    delays_df = (
        arrivals_df.filter(f"OrderDateKey != {PLACEHOLDER_DATE_KEY}")
        .groupBy(
            "Canal",
            F.datediff(F.expr("date(LoadedAt)"), date_from_key("OrderDateKey")).alias(
                "delay"
            ),
        )
        .agg(F.expr("count(*) AS lines"), total("SalesAmount").alias("revenue"))
        .filter("delay IS NOT NULL")
    )
    arrived_lines, arrived_revenue = (
        f"sum(if(delay <= waited_days, {metric}, 0))" for metric in ("lines", "revenue")
    )
    return (
        delays_df.withColumn("waited_days", F.explode(F.lit(sorted(set(waits)))))
        .groupBy("Canal", "waited_days")
        .agg(
            F.expr(f"{arrived_lines} AS arrived_lines"),
            cast_money_total(arrived_revenue).alias("arrived_revenue"),
            percentage(arrived_lines, "sum(lines)").alias("lines_pct"),
            percentage(arrived_revenue, "sum(revenue)").alias("revenue_pct"),
        )
    )
