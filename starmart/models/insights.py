"""Key driver analysis: the segments that best explain year-over-year revenue changes."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import in_year_range
from starmart.functions.money import cast_money_total, percentage, total
from starmart.operators.joins import Dimension, lookup_all
from starmart.operators.star import build_buyer_dimension
from starmart.sources.scratch import checkpointed

# Columns that can define a segment, keyed by the label used in findings.
ATTRIBUTES = {
    "channel": "Canal",
    "category": "Categoria",
    "subcategory": "Subcategoria",
    "territory group": "GrupoTerritorio",
    "region": "region",
    "buyer type": "buyer_type",
    "buyer country": "buyer_country",
}
# A child segment explains its parent if it has at least this share of the parent's unexplained revenue.
EXPLAINED_SHARE = 0.8

_PARENT_SEGMENTS_EXPR = "transform(segment, term -> array_remove(segment, term))"


def revenue_insights(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    resellers: DataFrame,
    territories: DataFrame,
    first_year: int,
    last_year: int,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` segments per year whose revenue deviates most from their parent segment's trend.

    All segments defined by one or two `ATTRIBUTES` are searched. A segment's `unexplained` revenue is its
    residual after applying the growth rate of the parent in `compared_with`: the whole business, or
    whichever of its two parents predicts it better. This avoids repeating a broad trend for each child.
    Conversely, a parent is dropped when one of its children explains its residual.
    """
    lines = sales.filter(in_year_range(first_year - 1, last_year))
    enriched = _join_dimensions(lines, products, customers, resellers, territories)
    residuals = checkpointed(
        _compute_residuals(
            checkpointed(_yearly_segment_revenue(enriched, first_year, last_year))
        )
    )
    children = residuals.selectExpr(
        "Ano AS part_year",
        f"explode({_PARENT_SEGMENTS_EXPR}) AS part_of",
        "best.gap AS part_gap",
    )
    explained_by_child = F.expr(
        f"part_year = Ano AND part_of = segment AND part_gap / best.gap >= {EXPLAINED_SHARE}"
    )
    rank_expr = "row_number() OVER (PARTITION BY Ano ORDER BY best.size DESC, size(segment), segment)"
    findings = residuals.join(children, explained_by_child, "left_anti").select(
        "Ano",
        F.expr(f"{rank_expr} AS finding_rank"),
        F.expr("array_join(segment, ' and ') AS segment"),
        F.expr("coalesce(get(best.parent, 0), 'all sales') AS compared_with"),
        "previous_revenue",
        "revenue",
        cast_money_total("revenue - previous_revenue").alias("revenue_change"),
        percentage("revenue - previous_revenue", "previous_revenue").alias(
            "growth_pct"
        ),
        F.expr("100 * (best.parent_growth - 1) AS expected_growth_pct"),
        F.expr("best.gap AS unexplained"),
    )
    description = F.format_string(
        "In %d, %s earned %s %s than if it had moved with %s.",
        "Ano",
        "segment",
        F.expr("format_number(abs(unexplained), 0)"),
        F.expr("if(unexplained > 0, 'more', 'less')"),
        "compared_with",
    )
    return findings.filter(f"finding_rank <= {top_n}").withColumn(
        "finding", description
    )


def _compute_residuals(segments: DataFrame) -> DataFrame:
    """Add each segment's best-fitting parent and residual as `best`, dropping residuals smaller than one cent."""
    parents = segments.filter("previous_revenue > 0").selectExpr(
        "Ano",
        "segment AS parent",
        "double(revenue) / double(previous_revenue) AS parent_growth",
    )
    residual = "(double(revenue) - double(previous_revenue) * parent_growth)"
    return (
        segments.selectExpr("*", f"explode({_PARENT_SEGMENTS_EXPR}) AS parent")
        .join(parents, ["Ano", "parent"])
        .groupBy(*segments.columns)
        .agg(
            F.expr(
                f"min(struct(abs({residual}) AS size, parent, parent_growth, {residual} AS gap)) AS best"
            )
        )
        .filter("best.size >= 0.01")
    )


def _join_dimensions(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    resellers: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    buyers = build_buyer_dimension(customers, resellers).drop("buyer_city")
    regions = territories.selectExpr(
        "TerritorioKey", "GrupoTerritorio", "concat_ws(', ', Regiao, Pais) AS region"
    )
    dimensions = [
        Dimension(
            products.select("ProdutoKey", "Categoria", "Subcategoria"), ["ProdutoKey"]
        ),
        Dimension(buyers, ["CanalKey", "ClienteKey"]),
        Dimension(regions, ["TerritorioKey"]),
    ]
    return lookup_all(sales, dimensions)


def _yearly_segment_revenue(
    lines: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Aggregate current and prior-year revenue by segment and year.

    A segment is an array of attribute-value terms; the empty array represents all sales. Lines are
    pre-aggregated by all attributes, so only the aggregated rows are exploded into segments.
    """
    terms = [
        f"concat('{label} ', coalesce({column}, '(unknown)'))"
        for label, column in ATTRIBUTES.items()
    ]
    grouping_sets = (
        indices
        for size in range(3)
        for indices in itertools.combinations(range(len(terms)), size)
    )
    segments = ", ".join(
        f"array({', '.join(f'terms[{i}]' for i in indices)})"
        for indices in grouping_sets
    )
    return (
        lines.groupBy("Ano", *ATTRIBUTES.values())
        .agg(total("Receita").alias("amount"))
        .selectExpr("Ano", "amount", f"array({', '.join(terms)}) AS terms")
        .selectExpr("Ano", "amount", f"explode(array({segments})) AS segment")
        .groupBy("Ano", "segment")
        .agg(total("amount").alias("amount"))
        .selectExpr(
            "segment", "amount", "posexplode(array(Ano, Ano + 1)) AS (age, Ano)"
        )
        .filter(f"Ano >= {first_year} AND Ano <= {last_year}")
        .groupBy("Ano", "segment")
        .agg(
            total("amount", where="age = 1").alias("previous_revenue"),
            total("amount", where="age = 0").alias("revenue"),
        )
    )
