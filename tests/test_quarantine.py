"""Test that quarantining separates valid and invalid sales lines without dropping or modifying any."""

from __future__ import annotations

from starmart.quality import quarantine
from starmart.sources.layer import ParquetLayer
from starmart.views import SourceViews
from tests.builders import line
from tests.compare import assert_same_rows


def test_union_of_accepted_and_quarantined_lines_matches_input(
    spark, odd_dir, tmp_path
):
    views = SourceViews.of(spark, odd_dir)
    layer = ParquetLayer(spark, str(tmp_path))
    quarantine.quarantine_invalid_lines(
        views.deliveries, views.source.read("product"), layer
    )
    df = layer.read(quarantine.ACCEPTED_TABLE).unionByName(
        layer.read(quarantine.QUARANTINE_TABLE).drop("reasons")
    )
    assert_same_rows(df.collect(), views.deliveries.collect())


def test_invalid_line_is_counted_once_per_failed_rule(spark, views_of, tmp_path):
    views = views_of(
        product=[{"ProductKey": 1}],
        internet_sales=[
            line("credit", SalesAmount=-5, OrderQuantity=0),
            line("unlisted", ProductKey=2),
            line("hopeless", ProductKey=None, OrderDateKey=20130230, Freight=None),
            line("undated", OrderDateKey=None),
        ],
    )
    layer = ParquetLayer(spark, str(tmp_path))
    failure_counts = quarantine.quarantine_invalid_lines(
        views.raw_lines, views.source.read("product"), layer
    )
    assert failure_counts == {
        "bad_date": 2,
        "no_product": 1,
        "unlisted_product": 1,
        "null_measure": 1,
    }
    assert [
        row.SalesOrderNumber for row in layer.read(quarantine.ACCEPTED_TABLE).collect()
    ] == ["credit"]
