"""Test that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import bisect
import itertools
from collections import defaultdict

import pytest

from starmart.sketches import abc, lines, queries
from starmart.views import SourceViews
from tests.builders import line
from tests.compare import select


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyer_and_order_counts_are_within_tolerance(spark, source_dir):
    exact_rows = select(
        source_dir,
        """SELECT Canal, Ano, Mes, count(*), count(DISTINCT ClienteKey), count(DISTINCT SalesOrderNumber)
           FROM lines WHERE Ano IS NOT NULL GROUP BY Canal, ROLLUP (Ano, Mes)""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_distinct_buyers(spark, source_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for *group_key, line_count, buyer_count, order_count in exact_rows:
        expected_counts = (
            pytest.approx(count, rel=0.05, abs=2)
            for count in (buyer_count, order_count)
        )
        assert estimates[tuple(group_key)] == (line_count, *expected_counts)


def test_sketches_merge_across_loads(views_of):
    first_df, second_df = (
        lines.monthly_summaries(
            views_of(
                internet_sales=[line(f"SO{n}", CustomerKey=n // 2) for n in keys]
            ).sales
        )
        for keys in (range(60), range(40, 100))
    )
    assert {
        row[3:]
        for row in lines.estimate_distinct_counts(first_df.union(second_df)).collect()
    } == {(120, 50, 100)}


def test_margin_quantiles_are_within_tolerance(spark, source_dir):
    exact_rows = select(
        source_dir,
        "SELECT Canal, Categoria, list(Margem_Pct ORDER BY Margem_Pct) FROM lines LEFT JOIN products USING (ProductKey)"
        " GROUP BY ALL",
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_margin_quantiles(spark, source_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for channel, category, margins in exact_rows:
        count, *values = estimates[channel, category]
        assert count == len(margins)
        assert margins[0] <= values[0] <= values[1] <= values[2] <= margins[-1]
        for quantile, value in zip((0.05, 0.5, 0.95), values):
            assert (
                bisect.bisect_left(margins, value - 1e-9)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                bisect.bisect_right(margins, value + 1e-9)
                >= (quantile - 0.002) * count - 1
            )


def test_frequent_product_counts_are_within_tolerance(spark, source_dir):
    exact_rows = select(
        source_dir,
        """SELECT Canal, ProductKey, count(*), sum(count(*)) OVER (PARTITION BY Canal)
           FROM lines WHERE ProductKey IS NOT NULL GROUP BY Canal, ProductKey""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_frequent_products(spark, source_dir).collect()
    }
    assert set(estimates) <= {row[:2] for row in exact_rows if row[2] >= 0.001 * row[3]}
    for channel, product, count, channel_total in exact_rows:
        if count >= 0.002 * channel_total or (channel, product) in estimates:
            assert estimates[channel, product] == (
                pytest.approx(count, abs=0.001 * channel_total),
                channel_total,
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END"
    )
    sales_df = spark.range(550_000).selectExpr(
        "'Internet' AS Canal", f"{product_expr} AS ProdutoKey"
    )
    assert lines.find_frequent_products(sales_df).collect() == [
        ("Internet", -1, pytest.approx(1100, abs=550), 550_000)
    ]


def assert_classes_within_tolerance(classes_df, sales_df):
    exact_df = (
        sales_df.dropna(subset="ProdutoKey")
        .groupBy("Canal", "ProdutoKey")
        .sum("Receita")
    )
    rows = classes_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(exact_df.collect())
    rows_by_channel = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.revenue, row.ProdutoKey)):
        rows_by_channel[row.Canal].append(row)
    for ranked_rows in rows_by_channel.values():
        total = sum(row.revenue for row in ranked_rows)
        actual_classes = [row.Classe_ABC for row in ranked_rows]
        assert actual_classes == sorted(actual_classes)
        for row, running_total in zip(
            ranked_rows, itertools.accumulate(row.revenue for row in ranked_rows)
        ):
            allowed = "C"
            if total > 0:
                start_pct = 100 * (running_total - row.revenue) / total
                end_pct = 100 * running_total / total
                allowed = "A" if end_pct <= 80 else "B" if end_pct <= 95 else "C"
                allowed += "AB" * (start_pct <= 81 and end_pct >= 79) + "BC" * (
                    start_pct <= 96 and end_pct >= 94
                )
            assert row.Classe_ABC in allowed, row


def test_abc_classes_are_within_tolerance(spark, source_dir):
    classes_df = queries.approx_abc_classes(spark, source_dir)
    assert_classes_within_tolerance(classes_df, SourceViews.of(spark, source_dir).sales)


@pytest.mark.parametrize(
    "revenues", [[10] * 400, [9000, *[1] * 999], [500, 400, 0, -300], [5, -5], [5, -50]]
)
def test_abc_classes_with_ties_outliers_and_negative_revenue(views_of, revenues):
    df = views_of(
        reseller_sales=[
            line(ProductKey=key, SalesAmount=value)
            for key, value in enumerate(revenues)
        ]
    ).sales
    assert_classes_within_tolerance(abc.estimate_abc_classes(df), df)
