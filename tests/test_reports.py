"""Test reports against manually calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.reports import queries
from tests.builders import line, write_sources
from tests.compare import assert_same_rows


def make_sale(
    date_key: int, amount: float, order_number: str = "A", **overrides
) -> dict:
    return line(order_number, OrderDateKey=date_key, SalesAmount=amount, **overrides)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_sources(tmp_path, **tables)
    ).collect()


def test_fiscal_year_includes_quarters_outside_reporting_years(report):
    periods = {
        20091215: (2010, 3),
        20100215: (2010, 4),
        20101215: (2011, 3),
        20150115: (2015, 4),
    }
    date_rows = [
        {
            "DateKey": date_key,
            "CalendarYear": date_key // 10000,
            "FiscalYear": year,
            "FiscalQuarter": quarter,
        }
        for date_key, (year, quarter) in periods.items()
    ]
    sales = [
        make_sale(date_key, amount)
        for date_key, amount in zip(periods, [100, 200, 150, 70])
    ]
    assert sorted(
        report(queries.fiscal_quarter_sales, date=date_rows, internet_sales=sales)
    ) == [
        ("Internet", 2010, 3, 1, 100, 40, 100, None, None),
        ("Internet", 2010, 4, 1, 200, 140, 300, None, None),
        ("Internet", 2011, 3, 1, 150, 90, 150, 100, 50),
        ("Internet", 2015, 4, 1, 70, 10, 70, None, None),
    ]


def test_mom_growth_spans_year_end_and_is_null_after_missing_or_zero_month(report):
    sales = [
        make_sale(20121201, 100),
        make_sale(20130131, 150),
        make_sale(20130301, 0),
        make_sale(20130401, 30),
        make_sale(20130230, 9),
    ]
    rows = report(
        queries.mom_growth,
        internet_sales=sales,
        reseller_sales=[make_sale(20130105, 50)],
    )
    assert sorted(rows) == [
        ("Internet", 2012, 12, 100, None, None),
        ("Internet", 2013, 1, 150, 100, 50),
        ("Internet", 2013, 3, 0, None, None),
        ("Internet", 2013, 4, 30, 0, None),
        ("Reseller", 2013, 1, 50, None, None),
        ("Total", 2012, 12, 100, None, None),
        ("Total", 2013, 1, 200, 100, 100),
        ("Total", 2013, 3, 0, None, None),
        ("Total", 2013, 4, 30, 0, None),
    ]


def test_period_growth_ignores_intermediate_years(report):
    sales = [
        make_sale(20111231, 200),
        make_sale(20120601, 999),
        make_sale(20130101, 300),
    ]
    rows = report(
        queries.period_growth,
        internet_sales=sales,
        reseller_sales=[make_sale(20130101, 100)],
    )
    assert sorted(rows) == [
        ("Internet", 200, 300, 50),
        ("Reseller", 0, 100, None),
        ("Total", 200, 400, 100),
    ]


def test_target_vs_actual_sums_targets_and_keeps_unmatched_months(report):
    targets = [
        {
            "Channel": "Internet",
            "CalendarYear": 2013,
            "MonthNumberOfYear": month,
            "TargetAmount": amount,
        }
        for month, amount in [(1, 150), (1, 50), (2, 80), (3, None), (4, 0), (13, 5)]
    ]
    rows = report(
        queries.target_vs_actual,
        sales_target=targets,
        internet_sales=[make_sale(20130101, 150), make_sale(20130301, 7)],
    )
    assert sorted(rows) == [
        ("Internet", 2013, 1, 150, 200, -50, 75),
        ("Internet", 2013, 2, 0, 80, -80, 0),
        ("Internet", 2013, 3, 7, None, None, None),
        ("Internet", 2013, 4, 0, 0, 0, None),
    ]


def test_unknown_territories_are_grouped_and_included_in_total(report):
    geography = {"SalesTerritoryCountry": "X", "SalesTerritoryGroup": "G"}
    territories = [
        {"SalesTerritoryKey": key, "SalesTerritoryRegion": region, **geography}
        for key, region in [(1, "North"), (2, "South"), (3, "Unsold")]
    ]
    sales = [
        make_sale(0, amount, SalesTerritoryKey=key)
        for key, amount in [(1, 60), (2, 20), (9, 15), (None, 5)]
    ]
    assert_same_rows(
        report(queries.territory_revenue, territory=territories, internet_sales=sales),
        [
            ("G", "X", "North", 60, 60.0, 75.0),
            ("G", "X", "South", 20, 20.0, 25.0),
            (None, None, None, 20, 20.0, 100.0),
        ],
    )


def test_growth_bridge_decomposes_into_price_volume_new_and_lost_products(report):
    sales = [
        make_sale(20120101, 100, OrderQuantity=10),
        make_sale(20130101, 180, OrderQuantity=15),
        make_sale(20120101, 40, ProductKey=2),
        make_sale(20130101, 25, ProductKey=3),
        make_sale(20130101, -9, OrderQuantity=-1),
    ]
    rows = {
        row[:2]: row[2:] for row in report(queries.growth_bridge, internet_sales=sales)
    }
    assert len(rows) == 8 and rows["Reseller", 2013] == (0,) * 6
    assert rows["Internet", 2013] == (140, 205, 25, 40, 50, 30)


def test_revenue_drop_alert_spans_year_end_and_threshold_is_inclusive(report):
    baseline_sales = [
        make_sale(date_key, 100) for date_key in (20121201, 20130101, 20130201)
    ]
    sales = [
        *baseline_sales,
        make_sale(20131201, 70),
        make_sale(20140201, 70.0001),
        make_sale(20141201, 70),
    ]
    assert report(queries.revenue_drop_alerts, internet_sales=sales) == [
        ("Internet", 1, date(2013, 12, 1), date(2014, 1, 1), 2, 130)
    ]


def test_rfm_assigns_equal_scores_to_tied_customers(report):
    sales = [
        make_sale(20141231, 10, "A", CustomerKey=1),
        make_sale(20140101, 10, "B", CustomerKey=1),
        make_sale(20141231, 50, "C", CustomerKey=2),
        make_sale(20141222, 20, "D", CustomerKey=3),
        make_sale(20150101, 99, "E", CustomerKey=3),
    ]
    assert sorted(report(queries.customer_rfm, internet_sales=sales)) == [
        (1, 1, 2, 20, 2, 4, 1),
        (2, 1, 1, 50, 2, 1, 4),
        (3, 10, 1, 20, 1, 1, 1),
    ]


def test_sales_cube_totals_count_distinct_orders_across_cells(report):
    sales = [make_sale(20121231, 100), make_sale(20130101, 200)]
    cube = report(
        queries.sales_cube,
        internet_sales=sales,
        reseller_sales=[make_sale(20130101, 60)],
    )
    cells = {row[:3]: row[5:] for row in cube}
    assert cells[15, None, None] == (360, 180, 3, 2, 50)
    assert cells[11, None, "Internet"] == (300, 180, 2, 1, 60)
    assert cells[7, 2012, None] == (100, 40, 1, 1, 40)
    assert len(cube) == 4 * (3 + 2 + 2 + 1)
