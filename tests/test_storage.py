"""Test source readers, storage layers, catalog publishing and scratch storage."""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException

from starmart.plans.queries import dim_territory
from starmart.reports.queries import channel_summary
from starmart.sources import scratch
from starmart.sources.catalog import (
    SparkDatabase,
    TableExistsError,
    format_dates_for_export,
)
from starmart.sources.folder import Folder
from starmart.sources.layer import (
    MissingTableError,
    ParquetLayer,
    get_max_rows_per_file,
)
from starmart.sources.parquet import ParquetSource
from starmart.sources.schemas import MissingColumnsError, enforce_schema
from starmart.streaming.queries import stream_clean_sales
from tests.builders import build_arrow_table, line


def test_missing_source_column_raises(spark, tmp_path):
    spark.sql("SELECT 1L AS ProductCategoryKey").write.parquet(
        str(tmp_path / "src_category.parquet")
    )
    with pytest.raises(
        MissingColumnsError,
        match="category lacks the columns EnglishProductCategoryName",
    ):
        ParquetSource(spark, str(tmp_path)).read("category")


@pytest.mark.parametrize("query", [channel_summary, stream_clean_sales])
def test_missing_measure_column_raises_instead_of_reading_nulls(spark, tmp_path, query):
    for table in ("internet_sales", "reseller_sales"):
        pq.write_table(
            build_arrow_table(table, [line()]).drop_columns("SalesAmount"),
            tmp_path / f"src_{table}.parquet",
        )
    with pytest.raises(MissingColumnsError, match="lacks the columns SalesAmount"):
        query(spark, str(tmp_path))


def test_schema_is_revalidated_after_column_is_dropped(spark, tmp_path):
    source = ParquetSource(spark, str(tmp_path))
    table = build_arrow_table("category", [{"ProductCategoryKey": 1}])
    pq.write_table(table, source.path("category"))
    assert source.read("category").collect() == [(1, None)]
    pq.write_table(table.drop_columns("ProductCategoryKey"), source.path("category"))
    with pytest.raises(MissingColumnsError):
        source.read("category")


def test_stream_can_be_created_before_source_files_exist(spark, tmp_path):
    assert ParquetSource(spark, str(tmp_path)).stream("category").isStreaming


def test_dim_territory_handles_whitespace_around_column_names(spark, tmp_path):
    table = build_arrow_table(
        "territory", [{"SalesTerritoryKey": 4, "SalesTerritoryRegion": "North"}]
    )
    padded_table = table.rename_columns([f" {name}\t" for name in table.column_names])
    pq.write_table(padded_table, tmp_path / "src_territory.parquet")
    assert dim_territory(spark, str(tmp_path)).collect() == [(4, "North", None, None)]


def test_enforce_schema_renames_and_casts_columns(spark):
    raw_df = spark.sql(
        "SELECT 'x' AS other, 1.5D AS ` price `, 7 AS KEY, double('NaN') AS cost"
    )
    result_df = enforce_schema(
        raw_df,
        {"Key": "bigint", "Price": "decimal(19,4)", "Cost": "decimal(19,4)"},
        "offers",
    )
    assert result_df.dtypes == [
        ("Key", "bigint"),
        ("Price", "decimal(19,4)"),
        ("Cost", "decimal(19,4)"),
    ]
    assert result_df.collect() == [(7, Decimal("1.5"), None)]


def test_layer_write_overwrites_table_and_returns_metrics(spark, tmp_path):
    layer = ParquetLayer(spark, str(tmp_path))
    layer.write(spark.range(9), "numbers")
    report = layer.write(spark.range(4), "numbers", {"top": "max(id)"})
    assert (report.status, report.rows, report.columns, report.figures) == (
        "ok",
        4,
        1,
        {"top": 3},
    )
    assert (layer.tables(), layer.read("numbers").count()) == (["numbers"], 4)


def test_table_with_few_files_is_split_into_one_file_per_core(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starmart.sources.layer.MIN_ROWS_PER_FILE", 10)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    layer = ParquetLayer(spark, str(tmp_path))
    layer.write(spark.range(0, 100, 1, 1), "whole")
    layer.write(
        layer.read("whole"),
        "cut",
        rows_per_file=get_max_rows_per_file(layer.read("whole")),
    )
    assert (len(layer.read("cut").inputFiles()), layer.read("cut").count()) == (4, 100)
    assert (
        get_max_rows_per_file(layer.read("cut"))
        is get_max_rows_per_file(spark.range(100))
        is None
    )


def test_failed_write_leaves_no_partial_table(spark, tmp_path):
    layer = ParquetLayer(spark, str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError)):
        layer.write(
            spark.range(0, 40, 1, 4).selectExpr(
                "if(id = 39, raise_error('broken row'), id) AS id"
            ),
            "numbers",
        )
    assert layer.tables() == []
    with pytest.raises(MissingTableError):
        layer.read("numbers")


def test_snapshot_stays_readable_after_failed_or_successful_overwrite(spark, tmp_path):
    layer = ParquetLayer(spark, str(tmp_path))
    layer.write(spark.range(3), "numbers")
    with pytest.raises((PySparkException, Py4JJavaError)):
        layer.write(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('broken row'), id) AS id"
            ),
            "numbers",
        )
    snapshot_df = layer.read("numbers")
    layer.write(spark.range(5), "numbers")
    assert (
        snapshot_df.count(),
        layer.read("numbers").count(),
        len(layer.obsolete_folders()),
    ) == (3, 5, 2)


def test_dates_and_timestamps_are_exported_as_date_strings(spark):
    rows = spark.sql(
        """SELECT DATE'2013-01-15' AS `a day`, TIMESTAMP_NTZ'2013-01-15 23:30:00' AS wall,
                               TIMESTAMP'2013-01-15 23:30:00' AS zoned, date(NULL) AS unknown, 5 AS n"""
    )
    assert format_dates_for_export(rows).first() == (
        "2013-01-15",
        "2013-01-15",
        "2013-01-15",
        None,
        5,
    )


def test_tables_from_previous_application_are_discovered_and_preserved(spark, tmp_path):
    def create_database():
        return SparkDatabase(
            spark, f"db_{uuid.uuid4().hex}", str(tmp_path / "it's here")
        )

    df = spark.range(4).selectExpr("id", "int(nullif(id % 2, 0)) AS part")
    create_database().publish(df, "numbers", partition_by=["part"])
    create_database().publish(df, "numbers", "append", partition_by=["part"])
    with pytest.raises(TableExistsError):
        create_database().publish(df, "numbers", "fail")
    database = create_database()
    assert database.tables() == ["numbers"]
    assert spark.sql(
        f"SELECT count(*), count(part) FROM {database.full_name('numbers')}"
    ).first() == (8, 4)


def test_relative_path_resolves_against_working_directory(spark, tmp_path):
    SparkDatabase(spark, f"db_{uuid.uuid4().hex}", os.path.relpath(tmp_path)).publish(
        spark.range(3), "numbers"
    )
    assert ParquetLayer(spark, str(tmp_path)).read("numbers").count() == 3


def test_replace_drops_old_partitions_despite_dynamic_overwrite_mode(spark, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    database = SparkDatabase.temporary(spark)
    for year in (2012, 2013):
        database.publish(
            spark.range(1).selectExpr("id", f"{year} AS Ano"),
            "years",
            partition_by=["Ano"],
        )
    assert database.read("years").collect() == [(0, 2013)]


def test_tables_are_marked_complete_when_session_disables_success_markers(
    spark, configure, tmp_path
):
    layer = ParquetLayer(spark, str(tmp_path))
    database = SparkDatabase.temporary(spark)
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    layer.write(spark.range(3), "numbers")
    database.publish(spark.range(3), "numbers")
    assert layer.tables() == database.tables() == ["numbers"]


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "log"))
    folder.create_text("1.json", f"não {datetime(2013, 1, 15)}")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert (folder.names(), folder.read_text("1.json")) == (
        ["1.json"],
        "não 2013-01-15 00:00:00",
    )


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch.create_scratch_dir(spark)
    second_dir = scratch.create_scratch_dir(spark)
    assert first_dir != second_dir
    assert second_dir.startswith(scratch.get_checkpoint_dir(spark).rstrip("/"))


def fake_session_without_checkpoint_dir(spark, master: str, recorded_dirs: list[str]):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(spark, master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(
            fake_session_without_checkpoint_dir(spark, master, [])
        )


def test_local_session_defaults_to_temporary_checkpoint_dir(spark):
    recorded_dirs = []
    checkpoint_dir = scratch.get_checkpoint_dir(
        fake_session_without_checkpoint_dir(spark, "local[2]", recorded_dirs)
    )
    assert recorded_dirs == [checkpoint_dir]
    assert Path(checkpoint_dir).is_dir()
