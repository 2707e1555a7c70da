"""Test warehouse refresh stages, failure handling and run history."""

from __future__ import annotations

import dataclasses
import logging
from pathlib import Path

import pytest

from starmart.definitions import load_sql_definitions
from starmart.operators import marts, star
from starmart.plans import layers
from starmart.plans.refresh import RefreshError, Warehouse, refresh
from starmart.registry import discover_queries
from starmart.sources.catalog import format_dates_for_export
from starmart.sources.layer import ParquetLayer
from starmart.sources.parquet import ParquetSource
from starmart.views import SourceViews
from tests.builders import line, generate_dirty_tables, write_sources
from tests.compare import assert_matches_sql, assert_same_rows


def collect_published_rows(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: sorted(map(repr, df.collect()))
        for name, df in warehouse.tables("refined").items()
    }


def collect_refresh_history(warehouse: Warehouse) -> list[tuple]:
    return warehouse.history().select("attempt", "outcome", "stage", "status").collect()


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, ParquetSource(spark, odd_dir))
    return warehouse


@pytest.fixture
def broken_geography(spark, tmp_path):
    source_dir = write_sources(tmp_path / "source", **generate_dirty_tables(lines=20))
    # Deliberately add a corrupt file to make the geography table unreadable.
    Path(source_dir, "src_geography.parquet", "part-9.parquet").write_bytes(
        b"not a Parquet file"
    )
    return ParquetSource(spark, source_dir)


def test_published_star_schema_matches_source_views(spark, odd_dir, built):
    views = SourceViews.of(spark, odd_dir)
    expected = {
        name: format_dates_for_export(views.dimension(name)) for name in star.DIMENSIONS
    }
    expected[marts.ABC_MART] = marts.abc_curve(views.sales, views.products)
    expected[marts.SEASONALITY_MART] = marts.seasonality(views.sales)
    assert built.refined.tables() == sorted(layers.REFINED_TABLES)
    for name, expected_df in expected.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {built.refined.full_name(name)}").collect(),
            expected_df.collect(),
        )
    assert built.sales().dtypes == [("VendaKey", "bigint"), *views.sales.dtypes]
    assert_same_rows(built.sales().drop("VendaKey").collect(), views.sales.collect())


@pytest.mark.parametrize(
    "name",
    [
        "daily_revenue_trend",
        "period_growth",
        "product_cost_history",
        "sales_wide_table",
        "shipping_lead_time",
    ],
)
def test_warehouse_report_matches_reference_sql_on_sources(spark, odd_dir, built, name):
    warehouse_dir = str(Path(built.runs.path).parent)
    assert_matches_sql(
        discover_queries()[name](spark, warehouse_dir),
        load_sql_definitions()[name],
        odd_dir,
    )


def test_refresh_is_idempotent_and_logs_metrics(spark, odd_dir, built, caplog):
    rows_before = collect_published_rows(built)
    with caplog.at_level(logging.INFO, "starmart"):
        outcomes = refresh(built, ParquetSource(spark, odd_dir))
    assert collect_published_rows(built) == rows_before
    assert [
        (outcome.stage, outcome.status, len(outcome.tables)) for outcome in outcomes
    ] == [
        ("raw", "ok", 8),
        ("trusted", "ok", 7),
        ("refined", "ok", 9),
    ]
    assert (
        built.history().filter("NOT (seconds > 0 AND ended_at IS NOT NULL)").isEmpty()
    )
    sizes = (
        built.table_history()
        .filter("seconds > 0")
        .groupBy("stage", "table", "rows", "columns")
        .count()
        .collect()
    )
    assert sorted(row[:4] for row in sizes) == sorted(
        (outcome.stage, report.table, report.rows, report.columns)
        for outcome in outcomes
        for report in outcome.tables
    )
    for message in (
        "into 8 tables; failed: none",
        "missing measures with 0",
        "dim_product: nulls left",
        "Unified",
    ):
        assert message in caplog.text


def test_publishes_dimensions_then_fact_then_marts(built, caplog):
    with caplog.at_level(logging.INFO, "starmart"):
        refresh(built, stage="refined")
    order = [
        message.split("`")[3].partition("_")[0]
        for message in caplog.messages
        if message.startswith("Published")
    ]
    assert order == ["dim"] * 6 + ["fato"] + ["analytics"] * 2


def test_extraction_continues_after_unreadable_table(
    spark, broken_geography, tmp_path, caplog
):
    raw = ParquetLayer(spark, str(tmp_path / "raw"))
    failed = (
        layers.build_manifest(spark, layers.build_raw(broken_geography, raw))
        .filter("status = 'failed'")
        .collect()
    )
    assert [(row.table_name, row.row_count) for row in failed] == [
        ("dim_customer", None),
        ("dim_reseller", None),
    ]
    assert all(row.error for row in failed)
    assert set(raw.tables()) == set(layers.RAW_TABLES) - {
        "dim_customer",
        "dim_reseller",
    }
    assert "failed: dim_customer, dim_reseller" in caplog.text


def test_failed_extraction_aborts_refresh_and_blocks_downstream_stages(
    spark, broken_geography
):
    warehouse = Warehouse.temporary(spark)
    with pytest.raises(RefreshError, match="raw stage failed: dim_customer"):
        refresh(warehouse, broken_geography)
    with pytest.raises(RefreshError, match="No complete table"):
        refresh(warehouse, stage="trusted")
    with pytest.raises(RefreshError, match="No complete table"):
        refresh(warehouse, stage="refined")
    assert warehouse.trusted.tables() == warehouse.refined.tables() == []


def test_trusted_stage_rejects_raw_tables_from_different_runs(
    spark, odd_dir, broken_geography
):
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, ParquetSource(spark, odd_dir), stage="raw")
    with pytest.raises(RefreshError):
        refresh(warehouse, broken_geography, stage="raw")
    with pytest.raises(RefreshError, match="different runs"):
        refresh(warehouse, stage="trusted")
    assert warehouse.trusted.tables() == []


def test_refresh_accepts_custom_extracts_and_logs_nulls_by_channel(
    spark, views_of, caplog
):
    reseller_rows = [line(EmployeeKey=None), line(ResellerKey=None), line(), line()]
    source = views_of(
        internet_sales=[line(ProductKey=None), line("test order")],
        reseller_sales=reseller_rows,
    ).source
    extracts = {
        "fact_internet_sales": lambda source: source.read("internet_sales").filter(
            "SalesOrderNumber = 'A'"
        )
    }
    refresh(Warehouse.temporary(spark), source, extracts=extracts)
    assert [message for message in caplog.messages if "nulls left in" in message] == [
        "fact_internet_sales: nulls left in ProductKey 1 (100.0%), ShipDate 1 (100.0%)",
        "fact_reseller_sales: nulls left in ShipDate 4 (100.0%), ResellerKey 1 (25.0%), EmployeeKey 1 (25.0%)",
    ]


def test_failed_refresh_resumes_from_persisted_layers(spark, odd_dir, built):
    warehouse = Warehouse.temporary(spark)
    unwritable_warehouse = dataclasses.replace(
        warehouse, trusted=ParquetLayer(spark, "nowhere:///trusted")
    )
    with pytest.raises(RefreshError):
        refresh(unwritable_warehouse, ParquetSource(spark, odd_dir))
    assert warehouse.refined.tables() == []
    raw_files = [df.inputFiles() for df in warehouse.tables("raw").values()]

    refresh(warehouse, stage="trusted")
    refresh(warehouse, stage="refined")
    assert [df.inputFiles() for df in warehouse.tables("raw").values()] == raw_files
    assert collect_published_rows(warehouse) == collect_published_rows(built)
    assert_same_rows(
        collect_refresh_history(warehouse),
        [
            (1, "failed", "raw", "ok"),
            (1, "failed", "trusted", "failed"),
            (1, "failed", "refined", "skipped"),
            (2, "ok", "trusted", "ok"),
            (3, "ok", "refined", "ok"),
        ],
    )


def test_refresh_rejects_invalid_arguments_before_running(spark):
    warehouse = Warehouse.temporary(spark)
    with pytest.raises(ValueError, match="Unknown stage 'gold'"):
        refresh(warehouse, stage="gold")
    with pytest.raises(ValueError, match="needs a source"):
        refresh(warehouse)
    assert collect_refresh_history(warehouse) == []
