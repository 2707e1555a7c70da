"""Source reconciliation and referential integrity checks for the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import CHANNEL_NAMES, INTERNET, RESELLER, TOTAL
from starmart.functions.money import cast_money_total, total
from starmart.operators.tables import (
    add_total_channel,
    union_by_name,
    add_placeholder_rows,
)
from starmart.operators.versions import LINE_KEYS, VERSION, current_versions

FOREIGN_KEYS = ("ProdutoKey", "TerritorioKey", "ClienteKey", "TempoKey")

# Attributes that should be consistent across all lines of an order.
ORDER_ATTRIBUTES = {
    "buyer": "ClienteKey",
    "territory": "TerritorioKey",
    "date": "DataPedido",
}


def reconcile_channels(raw_lines: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compare row counts and revenue between the sources and the trusted fact table, per channel and in total.

    Also reports the revenue excluded from the ABC mart (null product) and the seasonality mart (null date).
    """
    source_totals_df = raw_lines.groupBy("Canal").agg(
        F.expr("count(*) AS source_rows"), total("SalesAmount").alias("sent")
    )
    fact_totals_df = fact_df.groupBy("Canal").agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("min(VendaKey) AS first_key"),
        F.expr("max(VendaKey) AS last_key"),
        total("SalesAmount").alias("stored"),
        total("SalesAmount", where="ProductKey IS NULL").alias("no_product"),
        total("SalesAmount", where="OrderDate IS NULL").alias("no_date"),
    )
    return (
        add_placeholder_rows(
            add_total_channel(union_by_name([source_totals_df, fact_totals_df])),
            Canal=[*CHANNEL_NAMES, TOTAL],
        )
        .groupBy("Canal")
        .agg(
            F.expr("coalesce(sum(source_rows), 0) AS source_rows"),
            F.expr("coalesce(sum(fact_rows), 0) AS fact_rows"),
            total("sent").alias("source_revenue"),
            total("stored").alias("fact_revenue"),
            F.expr("min(first_key) AS first_key"),
            F.expr("max(last_key) AS last_key"),
            total("no_product").alias("revenue_without_product"),
            total("no_date").alias("revenue_without_date"),
        )
    )


def check_referential_integrity(
    sales: DataFrame,
    products: DataFrame,
    territories: DataFrame,
    customers: DataFrame,
    resellers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Count the order lines with matched, null and orphaned keys, per channel and foreign key.

    The fact table is scanned once and aggregated by key value before the join, so a hot key
    contributes only one row. Buyer keys are looked up only in the dimension for the line's channel.
    """
    fact_keys_df = (
        sales.unpivot(["Canal", "Receita"], list(FOREIGN_KEYS), "key_name", "value")
        .groupBy("Canal", "key_name", "value")
        .agg(F.expr("count(*) AS lines"), F.expr("sum(Receita) AS revenue"))
        .selectExpr("*", "if(key_name = 'ClienteKey', Canal, key_name) AS target")
    )
    dim_keys_df = union_by_name(
        dim_df.selectExpr(f"'{target}' AS target", f"{key} AS value", "true AS listed")
        for target, dim_df, key in [
            ("ProdutoKey", products, "ProdutoKey"),
            ("TerritorioKey", territories, "TerritorioKey"),
            ("TempoKey", calendar, "TempoKey"),
            (INTERNET.name, customers, "ClienteKey"),
            (RESELLER.name, resellers, "RevendedorKey"),
        ]
    )
    is_orphan = "value IS NOT NULL AND listed IS NULL"
    return (
        add_placeholder_rows(
            fact_keys_df.join(dim_keys_df, ["target", "value"], "left"),
            Canal=CHANNEL_NAMES,
            key_name=FOREIGN_KEYS,
        )
        .groupBy("Canal", "key_name")
        .agg(
            F.expr("coalesce(sum(lines) FILTER (WHERE listed), 0) AS matched_lines"),
            F.expr(
                "coalesce(sum(lines) FILTER (WHERE value IS NULL), 0) AS null_lines"
            ),
            F.expr(
                f"coalesce(sum(lines) FILTER (WHERE {is_orphan}), 0) AS orphan_lines"
            ),
            F.expr(f"count_if({is_orphan}) AS orphan_keys"),
            total("revenue", where=is_orphan).alias("orphan_revenue"),
        )
    )


def find_order_conflicts(sales: DataFrame) -> DataFrame:
    """Return the orders whose lines have conflicting `ORDER_ATTRIBUTES`. Nulls are ignored.

    Such an order is counted once for each of its buyers, territories or periods, so order counts
    grouped by these attributes sum to more than the total.
    """
    conflict_exprs = ", ".join(
        f"if(min({key}) != max({key}), '{name}', NULL)"
        for name, key in ORDER_ATTRIBUTES.items()
    )
    orders_df = sales.groupBy("Canal", "NumeroPedido").agg(
        F.expr(f"concat_ws(',', {conflict_exprs}) AS conflicts"),
        F.expr("count(*) AS line_count"),
        total("Receita").alias("revenue"),
    )
    return orders_df.filter("conflicts != ''")


def repeated_lines(deliveries: DataFrame) -> DataFrame:
    """Return the duplicated order lines and how much their revenue is overstated without deduplication."""
    latest_df = current_versions(
        deliveries.select(*LINE_KEYS, *VERSION, "SalesAmount"),
        row_count=F.count("*"),
        revision_count=F.expr("bigint(size(collect_set(RevisionNumber)))"),
        loaded_revenue=total("SalesAmount"),
    )
    return (
        latest_df.filter("row_count > 1")
        .withColumn("current_revenue", cast_money_total("coalesce(SalesAmount, 0)"))
        .withColumn(
            "overstated_revenue", cast_money_total("loaded_revenue - current_revenue")
        )
        .drop(*VERSION, "SalesAmount")
    )
