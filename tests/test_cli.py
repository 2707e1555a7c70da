"""End-to-end CLI tests covering arguments, output tables and exit codes."""

from __future__ import annotations

import uuid

import pytest

from starmart.cli import main
from starmart.definitions import load_sql_definitions
from starmart.incremental.seasonality import QuarterlyMart
from starmart.operators import clean, marts
from starmart.plans.layers import REFINED_TABLES
from starmart.registry import discover_queries
from starmart.sources.versioned import VersionedTable
from starmart.views import SourceViews
from tests.builders import generate_dirty_tables, write_sources
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def load_in_two_deliveries(spark, tmp_path):
    """Return a helper that loads the dirty sales data in two batches, replays the first and returns the table path."""

    def run_load_job(job: str) -> str:
        tables = generate_dirty_tables()
        table_path = str(tmp_path / "table")
        for batch in (0, 1):
            batch_tables = {
                name: tables[name][batch::2]
                for name in ("internet_sales", "reseller_sales")
            }
            write_sources(tmp_path / str(batch), files=2, **batch_tables)
        for batch in "010":
            assert (
                main(
                    [
                        "load",
                        job,
                        "--source",
                        str(tmp_path / batch),
                        "--table",
                        table_path,
                        "--name",
                        batch,
                    ]
                )
                == 0
            )
        return table_path

    return run_load_job


def test_warehouse_refresh_status_and_query_commands(spark, odd_dir, tmp_path, capsys):
    database = f"db_{uuid.uuid4().hex}"
    args = ["--warehouse", str(tmp_path), "--database", database]
    assert main(["refresh", *args, "--stage", "refined"]) == 1
    assert main(["query", "period_growth", "--warehouse", str(tmp_path)]) == 1
    assert (
        main(
            [
                "refresh",
                *args,
                "--source",
                odd_dir,
                "--years",
                "2012",
                "2012",
                "--abc-limits",
                "0",
                "0",
            ]
        )
        == 0
    )
    assert spark.sql(f"SELECT DISTINCT Ano FROM {database}.dim_tempo").collect() == [
        (2012,)
    ]
    assert spark.sql(
        f"SELECT DISTINCT Classe_ABC FROM {database}.{marts.ABC_MART}"
    ).collect() == [("C",)]
    assert main(["status", *args]) == 0
    stdout = capsys.readouterr().out
    assert all(table in stdout for table in REFINED_TABLES)

    assert main(["query", "period_growth", "--warehouse", str(tmp_path)]) == 0
    assert "Total" in capsys.readouterr().out
    assert main(["query", "target_vs_actual", "--warehouse", str(tmp_path)]) == 1


def test_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert main(["query", "no_such_query", "--source", odd_dir]) == 1
    assert (
        main(
            [
                "query",
                "clean_reseller",
                "--source",
                odd_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert not output_df.filter(
        f"BusinessType = '{clean.RESELLER_DEFAULTS['BusinessType']}'"
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "setting", "rows"),
    [
        ("top_products", "count=3", 3),
        ("growth_bridge", "first_year=2014", 2),
        ("customer_rfm", "as_of=1000-01-01", 0),
    ],
)
def test_set_option_passes_parameter_to_query(
    spark, odd_dir, tmp_path, query, setting, rows
):
    output_path = str(tmp_path / "out")
    assert main(["query", query, "--source", odd_dir, "--set", "colour=red"]) == 1
    assert (
        main(
            [
                "query",
                query,
                "--source",
                odd_dir,
                "--set",
                setting,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == rows


def test_query_rejects_source_with_missing_columns(spark, tmp_path, caplog):
    spark.sql("SELECT 1L AS PromotionKey").write.parquet(
        str(tmp_path / "src_promotion.parquet")
    )
    assert main(["query", "clean_promotion", "--source", str(tmp_path)]) == 1
    assert "promotion lacks the columns PromotionAlternateKey" in caplog.text


def test_load_append_builds_unified_fact_table(spark, odd_dir, load_in_two_deliveries):
    fact_df = VersionedTable(spark, load_in_two_deliveries("append")).read()
    assert_matches_sql(
        fact_df.drop("VendaKey", "load"),
        load_sql_definitions()["unified_lines"],
        odd_dir,
    )
    assert sorted(row.VendaKey for row in fact_df.collect()) == list(
        range(1, fact_df.count() + 1)
    )


def test_load_merge_builds_current_lines_table(
    spark, odd_dir, tmp_path, load_in_two_deliveries
):
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "read",
                "--table",
                load_in_two_deliveries("merge"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), load_sql_definitions()["fact_upsert"], odd_dir
    )


def test_load_seasonality_matches_full_aggregation(
    spark, odd_dir, load_in_two_deliveries
):
    mart = (
        QuarterlyMart(spark, load_in_two_deliveries("seasonality"))
        .read()
        .drop("added_lines")
    )
    assert_same_rows(
        mart.collect(),
        marts.aggregate_quarterly_metrics(
            SourceViews.of(spark, odd_dir).sales
        ).collect(),
    )


def test_stream_processes_available_files_and_terminates(spark, odd_dir, tmp_path):
    args = ["--source", odd_dir, "--folder", str(tmp_path)]
    assert main(["stream", "daily-revenue", *args, "--files-per-batch", "2"]) == 0
    table = VersionedTable(spark, str(tmp_path / "daily"))
    assert table.loads() == ["batch-0", "batch-1"]
    assert_matches_sql(
        table.read(), load_sql_definitions()["stream_daily_revenue"], odd_dir
    )
