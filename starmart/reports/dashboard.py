"""Denormalized and pre-aggregated tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import percentage, total
from starmart.operators.joins import Dimension, lookup_all
from starmart.operators.star import build_buyer_dimension

# Maps each cube attribute to the bit set in `total_mask` when that attribute is rolled up.
CUBE_ATTRIBUTES = {"Ano": 8, "Canal": 4, "Categoria": 2, "GrupoTerritorio": 1}


def build_wide_table(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    resellers: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return one row per sales line, enriched with its product, region and buyer location.

    A buyer is looked up only in the dimension for the line's channel.
    """
    dimensions = [
        Dimension(
            products.select("ProdutoKey", "NomeProduto", "Categoria"), ["ProdutoKey"]
        ),
        Dimension(
            build_buyer_dimension(customers, resellers).drop("buyer_type"),
            ["CanalKey", "ClienteKey"],
        ),
        Dimension(territories.select("TerritorioKey", "Regiao"), ["TerritorioKey"]),
    ]
    return lookup_all(sales, dimensions).selectExpr(
        "Canal",
        "NumeroPedido",
        "LinhaPedido",
        "Ano",
        "ProdutoKey",
        "NomeProduto",
        "Categoria",
        "ClienteKey",
        "buyer_city",
        "buyer_country",
        "Regiao",
        "Receita",
        "Lucro",
    )


def sales_cube(
    sales: DataFrame, products: DataFrame, territories: DataFrame
) -> DataFrame:
    """Compute revenue, profit, line count and exact distinct order count for all 16 subsets of `CUBE_ATTRIBUTES`.

    A plain cube with a distinct count would shuffle every order 16 times. Instead, measures are summed
    once per finest-grain cell, and orders are counted by the set of cells they appear in.
    Both come from a single pass over the sales lines, and only that small aggregate is rolled up.
    """
    dimensions = [
        Dimension(products.select("ProdutoKey", "Categoria"), ["ProdutoKey"]),
        Dimension(
            territories.select("TerritorioKey", "GrupoTerritorio"), ["TerritorioKey"]
        ),
    ]
    cell_expr = f"struct({', '.join(CUBE_ATTRIBUTES)})"
    order_keys = ["CanalKey", "NumeroPedido"]
    lines = lookup_all(sales, dimensions).selectExpr("*", f"{cell_expr} AS cell")
    # Each collected set is bounded by the number of cube cells, regardless of order size.
    cell_and_order_totals = lines.groupingSets(
        [list(CUBE_ATTRIBUTES), order_keys], *CUBE_ATTRIBUTES, *order_keys
    ).agg(
        F.expr("grouping(NumeroPedido) = 0 AS is_order"),
        F.expr("sort_array(collect_set(cell)) AS cells"),
        total("Receita").alias("revenue"),
        total("Lucro").alias("profit"),
        F.expr("count(*) AS lines"),
    )
    cell_set_totals = cell_and_order_totals.groupBy("cells").agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE NOT is_order) AS {name}")
            for name in ("revenue", "profit", "lines")
        ),
        F.expr("count_if(is_order) AS orders"),
    )
    rollup_fields = ", ".join(
        f"if(total_mask & {bit} = 0, cell.{name}, NULL) AS {name}"
        for name, bit in CUBE_ATTRIBUTES.items()
    )
    return (
        cell_set_totals.selectExpr(
            "*", f"explode(sequence(0, {sum(CUBE_ATTRIBUTES.values())})) AS total_mask"
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({rollup_fields}))))",
        )
        .groupBy("total_mask", *CUBE_ATTRIBUTES)
        .agg(
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(orders) AS order_count"),
            percentage("sum(profit)", "sum(revenue)").alias("margin_pct"),
        )
    )
