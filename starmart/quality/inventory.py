"""Table row counts, column counts and control totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.tables import union_by_name

# Candidate column names for each control total, since names differ between layers.
CONTROL_TOTALS = {
    "revenue": ("SalesAmount", "Receita"),
    "profit": ("Lucro",),
    "net_revenue": ("Receita_Liquida", "ReceitaLiquida"),
}

_DIMENSION_METRICS = {
    "dim_tempo": ("min(Ano) AS first_year", "max(Ano) AS last_year"),
    "dim_produto": ("count(DISTINCT Categoria) AS category_count",),
    "dim_cliente": ("count(DISTINCT Pais) AS country_count",),
}


def build_inventory(
    tables: Mapping[str, DataFrame], totals: Mapping[str, tuple[str, ...]] | None = None
) -> DataFrame:
    """Return one row per table with its `row_count` and `column_count`.

    `totals` maps table names to the `CONTROL_TOTALS` to compute. These are null for the other tables.
    """

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        metric_names = (totals or {}).get(name, ())
        columns = df.columns
        sum_exprs = [
            total(
                next(column for column in CONTROL_TOTALS[metric] if column in columns)
            )
            for metric in metric_names
        ]
        metrics_df = df.select(
            F.lit(name), F.count("*"), F.lit(len(columns)), *sum_exprs
        )
        return metrics_df.toDF("table_name", "row_count", "column_count", *metric_names)

    return union_by_name(summarize_table(name, df) for name, df in tables.items())


def profile_dimensions(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dimension's row count, plus the year range and distinct category and country counts where applicable."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            *_DIMENSION_METRICS.get(name, ()),
        )
        for name, df in dimensions.items()
    )
