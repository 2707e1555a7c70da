"""Test the warehouse tables and marts against hand-calculated expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.channels import INTERNET
from starmart.functions.labels import AbcThresholds
from starmart.operators import clean, extract, marts, star
from starmart.quality.integrity import find_order_conflicts
from starmart.quality.missing import report_filled_measures, report_nulls
from starmart.reports import abc, headline, products
from tests.builders import line


def make_sale(order_number, date_key, quantity, amount, cost, tax, freight):
    measures = {
        "OrderQuantity": quantity,
        "SalesAmount": amount,
        "TotalProductCost": cost,
        "TaxAmt": tax,
    }
    return line(order_number, OrderDateKey=date_key, Freight=freight, **measures)


@pytest.fixture
def six_lines(views_of):
    return views_of(
        internet_sales=[
            make_sale("SO1", 20130115, 2, 100, 60, 8, 2),
            make_sale("SO1", 20130115, 1, 300, 270, 24, 6),
            make_sale("SO2", 20130230, 1, 50, 25, 4, 1),
        ],
        reseller_sales=[
            make_sale("SO3", 20131231, None, None, 30, None, None),
            make_sale("SO4", 20131001, 0, 200, 250, 16, 4),
            make_sale("SO5", 20131105, 2, -40, 10, 0, 0),
        ],
    )


def test_cleaning_fills_nulls_before_deriving_measures(six_lines):
    fact_df = six_lines.sales.orderBy("NumeroPedido", "Receita")
    assert fact_df.select(
        "DataPedido", "Lucro", "Margem_Pct", "TicketMedio", "ReceitaLiquida"
    ).collect() == [
        (date(2013, 1, 15), 40, 40, 50, 90),
        (date(2013, 1, 15), 30, 10, 300, 270),
        (None, 25, 50, 50, 45),
        (date(2013, 12, 31), -30, 0, 0, 0),
        (date(2013, 10, 1), -50, -25, 0, 180),
        (date(2013, 11, 5), -50, 0, -20, -40),
    ]


def test_seasonality_excludes_lines_with_null_dates(six_lines):
    assert sorted(marts.seasonality(six_lines.sales).collect()) == [
        (2013, 1, "Internet", 400, 70, 2, 175, 25, "2013 Q1"),
        (2013, 4, "Reseller", 160, -130, 3, -6.67, -8.33, "2013 Q4"),
    ]


def test_mean_line_margin_differs_from_aggregate_margin(six_lines):
    assert headline.compute_sales_kpis(six_lines.sales).first() == (
        6,
        610,
        -35,
        12.5,
        pytest.approx(380 / 6),
    )
    internet_row = (
        headline.compute_margin_and_order_value(six_lines.sales)
        .filter("Canal = 'Internet'")
        .first()
    )
    assert (internet_row.margin_pct, internet_row.order_ticket) == (
        pytest.approx(9500 / 450),
        225,
    )


def test_margin_waterfall_reconciles_gross_sales_to_contribution(six_lines):
    reseller_rows = (
        headline.compute_margin_waterfall(six_lines.sales)
        .filter("Canal = 'Reseller'")
        .collect()
    )
    assert reseller_rows == [
        ("Reseller", 2013, 200, 0, 40, 160, 290, -130, 16, 4, -150, -75)
    ]


def test_order_conflicts_ignore_null_values(views_of):
    consistent_lines = [
        line("sound"),
        line("sound", 2, CustomerKey=None, OrderDateKey=20130230),
    ]
    conflicting_lines = [
        line("split"),
        line("split", 2, CustomerKey=2, OrderDateKey=20130116),
    ]
    sales_df = views_of(
        internet_sales=consistent_lines + conflicting_lines,
        reseller_sales=[line("sound", SalesTerritoryKey=2)],
    ).sales
    assert find_order_conflicts(sales_df).collect() == [
        ("Internet", "split", "buyer,date", 2, 200)
    ]


def test_filled_and_remaining_nulls_are_reported(six_lines, caplog):
    assert report_filled_measures("lines", six_lines.raw_lines) == 4
    null_counts = report_nulls("lines", six_lines.sales)
    assert (null_counts["DataPedido"], null_counts["Receita"]) == (1, 0)
    assert "filled 4 missing measures" in caplog.text
    assert "DataPedido 1 (16.7%)" in caplog.text


def test_cleaning_drops_optional_date_keys(six_lines):
    raw_df = six_lines.source.as_stored("internet_sales")
    assert {"DueDateKey", "ShipDateKey"} == set(raw_df.columns) - set(
        clean.clean_sales(raw_df, INTERNET).columns
    )


def test_sales_fact_keeps_unknown_channel_lines_with_null_key(six_lines):
    lines_df = clean.clean_lines(six_lines.raw_lines).replace(
        "Reseller", "Market", "Canal"
    )
    key_counts_df = star.build_sales_fact(lines_df).groupBy("Canal", "CanalKey").count()
    assert sorted(key_counts_df.collect()) == [("Internet", 1, 3), ("Market", None, 3)]


@pytest.mark.parametrize(
    ("revenues", "shares", "classes"),
    [
        pytest.param(
            [50, 30, 15, 5], [50, 80, 95, 100], "AABC", id="exactly on the limits"
        ),
        pytest.param([90, 10], [90, 100], "BC", id="dominant product"),
        pytest.param([10], [100], "C", id="lone product"),
        pytest.param([60, 20, 20], [60, 80, 100], "AAC", id="tie across a limit"),
        pytest.param([70, 40, -10], [70, 110, 100], "ACC", id="negative revenue"),
        pytest.param([5, -5], [None, None], "CC", id="zero total"),
        pytest.param([-10, -30, -60], [10, 40, 100], "AAC", id="negative total"),
    ],
)
def test_abc_classes(views_of, revenues, shares, classes):
    lines = [
        line(ProductKey=key, SalesAmount=amount)
        for key, amount in [*enumerate(revenues), (None, 900)]
    ]
    abc_rows = (
        marts.classify_abc(marts.revenue_by(views_of(internet_sales=lines).sales))
        .orderBy("Rank")
        .collect()
    )
    assert [row.ProdutoKey for row in abc_rows] == list(range(len(revenues)))
    assert [row.Receita_Pct_Acum for row in abc_rows] == shares
    assert "".join(row.Classe_ABC for row in abc_rows) == classes


def test_abc_thresholds_are_configurable_and_summary_is_sorted_by_class(views_of):
    views = views_of(
        internet_sales=[line(ProductKey=key, SalesAmount=10) for key in range(10)]
    )
    summary_df = abc.summarize_classes(
        marts.abc_curve(views.sales, views.products, AbcThresholds(20, 55.5))
    )
    assert summary_df.select("Classe_ABC", "Produtos").collect() == [
        ("A", 2),
        ("B", 3),
        ("C", 5),
    ]


def test_top_products_are_sorted_by_rank_with_ties_broken_by_lowest_key(views_of):
    views = views_of(
        reseller_sales=[line(ProductKey=key, SalesAmount=key // 4) for key in range(16)]
    )
    top_rows = products.top_products(views.sales, views.products).collect()
    assert [row.ProdutoKey for row in top_rows] == [12, 13, 14, 15, 8, 9, 10, 11, 4, 5]
    assert [row.revenue_rank for row in top_rows] == list(range(1, 11))


def test_product_with_unmatched_foreign_key_gets_null_keys_and_default_labels(views_of):
    views = views_of(
        product=[
            {"ProductKey": 1, "ProductSubcategoryKey": 9},
            {"ProductKey": 2, "ProductSubcategoryKey": 3},
        ],
        subcategory=[
            {
                "ProductSubcategoryKey": 3,
                "EnglishProductSubcategoryName": "",
                "ProductCategoryKey": 9,
            }
        ],
    )
    hierarchy_df = views.trusted("dim_product").select(
        "ProductKey",
        "ProductSubcategoryKey",
        "SubcategoryName",
        "ProductCategoryKey",
        "CategoryName",
    )
    assert sorted(hierarchy_df.collect()) == [
        (1, None, "Sem Subcategoria", None, "Sem Categoria"),
        (2, 3, "", None, "Sem Categoria"),
    ]


def test_calendar_filters_by_year_range(views_of):
    source = views_of(
        date=[{"DateKey": year, "CalendarYear": year} for year in range(2008, 2017)]
    ).source
    assert sorted(row.Year for row in extract.calendar(source).collect()) == [
        2010,
        2011,
        2012,
        2013,
        2014,
    ]
    assert sorted(
        row.Year for row in extract.calendar(source, (2015, 2020)).collect()
    ) == [2015, 2016]


def test_clean_territory_trims_column_names_but_not_values(spark):
    cleaned_df = clean.clean_territory(spark.sql("SELECT ' North ' AS ` Region\t`"))
    assert cleaned_df.first().asDict() == {"Region": " North "}
