"""Test the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from starmart.channels import CHANNELS
from starmart.functions.dates import in_year_range
from starmart.incremental.facts import loaded_in_year_range
from starmart.incremental.restatement import month_close_restatement
from starmart.operators import clean, star
from starmart.plans import layers
from starmart.quality.integrity import repeated_lines
from starmart.reports import dashboard, queries
from starmart.sources.catalog import SparkDatabase
from starmart.views import SourceViews


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def views(spark, sample_dir):
    return SourceViews.of(spark, sample_dir)


def unified_fact(views):
    tables = (views.source.read(channel.source_table) for channel in CHANNELS)
    return clean.build_unified_fact(
        clean.union_channels_with_keys(*tables, whole_files=True)
    )


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(queries.mom_growth(spark, sample_dir))
    )
    assert schemas == ["OrderDateKey:bigint,SalesAmount:decimal(19,4)"] * 2


def test_internet_channel_filter_skips_reseller_scan(views, plan_of):
    assert "src_reseller_sales" not in plan_of(views.sales.filter("Canal = 'Internet'"))


def test_year_filters_are_pushed_down(views, plan_of):
    assert "GreaterThanOrEqual(CalendarYear,2010)" in plan_of(views.calendar)
    assert (
        plan_of(views.sales.filter(in_year_range(2012, 2013))).count(
            "GreaterThan(OrderDateKey,20120000)"
        )
        == 2
    )


def test_daily_trend_pushes_down_calendar_date_range(spark, sample_dir, plan_of):
    assert (
        plan_of(queries.daily_revenue_trend(spark, sample_dir)).count(
            "LessThanOrEqual(OrderDateKey,20141231)"
        )
        == 2
    )


def test_load_timestamp_filters_are_pushed_down(views, plan_of):
    plan = plan_of(views.deliveries.filter(loaded_in_year_range(2014, 2014)))
    assert (
        plan.count("GreaterThanOrEqual(LoadedAt,2014-01-01")
        == plan.count("LessThan(LoadedAt,2015-01-01")
        == 2
    )


@pytest.mark.parametrize("report", [month_close_restatement, repeated_lines])
def test_version_comparison_scans_each_channel_once_without_joins(
    views, plan_of, as_if_large, report
):
    plan = plan_of(report(views.deliveries))
    assert plan.count("Scan") == 2 and "Join" not in plan


def test_sales_cube_scans_sales_and_products_once(views, plan_of, as_if_large):
    plan = plan_of(dashboard.sales_cube(views.sales, views.products, views.territories))
    assert plan.count("src_internet_sales") == plan.count("src_product") == 1


def test_year_filters_prune_published_fact_partitions(spark, views, plan_of):
    database = SparkDatabase.temporary(spark)
    layers.publish_fact(unified_fact(views), database)
    plan = plan_of(database.read(star.FACT_TABLE).filter(in_year_range(2012, 2013)))
    assert re.search(r"PartitionFilters: \[[^]]*IN \(2012,2013\)", plan)


def test_surrogate_key_generation_shuffles_only_file_row_counts(
    views, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10b"})
    assert "Broadcast" not in plan_of(unified_fact(views))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    subplans = plan_of(unified_fact(views)).split("BroadcastHashJoin")
    assert len(subplans) == 3 and "Exchange" not in subplans[0]
    for channel_plan in subplans[1:]:
        lines_side, offsets_side = channel_plan.split("BroadcastExchange")
        assert "Exchange" not in lines_side
        assert re.findall(r"ReadSchema: struct<(.*)>", offsets_side) == ["", ""]


@pytest.mark.parametrize(
    "report", [queries.period_growth, queries.growth_bridge, queries.promotion_coverage]
)
def test_date_validation_codegen_stays_within_jit_size_limit(
    spark, sample_dir, configure, capsys, report
):
    """The JVM does not JIT-compile methods larger than 8,000 bytes."""
    configure({"spark.sql.adaptive.enabled": "false"})
    report(spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_top_products_applies_partial_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        plan_of(queries.top_products_by_territory(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.promotion_coverage,
        queries.daily_revenue_trend,
        queries.territory_revenue,
        queries.top_products,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, plan_of, as_if_large, report
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(report(spark, sample_dir))
    )
