"""Test incremental loads for failure recovery, idempotency and out-of-order delivery."""

from __future__ import annotations

import contextlib
from datetime import datetime
from unittest import mock

import pytest

from starmart.channels import CHANNELS
from starmart.definitions import load_sql_definitions
from starmart.incremental import facts
from starmart.incremental.restatement import (
    arrival_completeness,
    month_close_restatement,
)
from starmart.incremental.seasonality import QuarterlyMart
from starmart.sources.layer import MissingTableError
from starmart.sources.schemas import INGESTION_COLUMNS
from starmart.sources.versioned import VersionedTable
from starmart.views import SourceViews
from tests.builders import line
from tests.compare import assert_matches_sql, assert_same_rows


@contextlib.contextmanager
def stopping_before_the_record():
    """Simulate a load failure after the data files are written but before the commit is recorded."""
    with mock.patch.object(
        VersionedTable, "record", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def test_upsert_rewrites_only_affected_folders(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"), keys=["key"])
    with pytest.raises(MissingTableError):
        table.read()
    unaffected = table.append(
        spark.sql("VALUES (1, 'a'), (2, 'b') AS t(key, value)"), "first/load"
    ).folders
    matched = table.append(
        spark.sql("VALUES (NULL, 'c'), (4, 'd') AS t(key, value)").coalesce(1), "second"
    ).folders[1:]
    snapshot_df = table.read()

    commit = table.upsert(
        spark.sql("VALUES (NULL, 'C'), (5, 'e') AS t(key, value)"), "third"
    )
    assert (commit.inserted, commit.updated, commit.rows) == (1, 1, 5)
    assert_same_rows(
        table.read().collect(), [(1, "a"), (2, "b"), (None, "C"), (4, "d"), (5, "e")]
    )
    assert_same_rows(snapshot_df.collect(), [(1, "a"), (2, "b"), (None, "c"), (4, "d")])
    assert set(unaffected) < set(commit.folders)
    assert [path.split("/data/")[-1] for path in table.obsolete_folders()] == matched
    assert table.loads() == ["first/load", "second", "third"]


def test_upsert_rewrites_single_files_until_superseded_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starmart.sources.versioned.MAX_SUPERSEDED_FILES", 2)
    table = VersionedTable(spark, str(tmp_path), keys=["id"])
    table.append(spark.range(0, 50, 1, 5).selectExpr("id", "'old' AS value"), "first")
    counts = []
    for key in (0, 10, 20):
        commit = table.upsert(
            spark.sql(f"SELECT {key}L AS id, 'new' AS value"), str(key)
        )
        counts.append(
            (
                spark.read.parquet(f"{tmp_path}/data/{commit.folders[-1]}").count(),
                len(commit.superseded),
            )
        )
        # Deliberately corrupt superseded files to verify that they are never read again.
        for file in commit.superseded:
            (tmp_path / "data" / file).write_bytes(b"not a Parquet file")
        assert sorted(table.read().collect()) == [
            (n, "new" if n <= key and n % 10 == 0 else "old") for n in range(50)
        ]
    assert counts == [(10, 1), (10, 2), (30, 0)]


def test_upsert_moves_row_to_new_partition_and_preserves_unaffected_folders(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), keys=["id"], partition_by="month")
    append_commit = table.append(
        spark.range(30).selectExpr("id", "nullif(id % 3, 0) AS month"), "first"
    )
    upsert_commit = table.upsert(spark.sql("SELECT 3L AS id, 2L AS month"), "second")
    assert (
        len(append_commit.folders),
        len(set(append_commit.folders) & set(upsert_commit.folders)),
    ) == (3, 2)
    assert_same_rows(
        table.read().collect(), [(n, 2 if n == 3 else n % 3 or None) for n in range(30)]
    )


def test_small_loads_are_compacted_into_fewer_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starmart.sources.versioned.FAN_IN", 3)
    table = VersionedTable(spark, str(tmp_path))
    commits = [
        table.append_compacting(spark.range(n, n + 2), str(n), lambda df: df.distinct())
        for n in range(9)
    ]
    assert [len(commit.folders) for commit in commits] == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert (
        sorted(row.id for row in table.read().collect())
        == list(range(commits[-1].rows))
        == list(range(10))
    )


def test_empty_load_is_committed_without_changing_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["id"])
    commits = [
        table.upsert(spark.range(row_count), f"load {n}")
        for n, row_count in enumerate([0, 2, 0])
    ]
    assert [(commit.inserted, commit.rows) for commit in commits] == [
        (0, 0),
        (2, 2),
        (0, 2),
    ]
    assert (len(table.loads()), table.read().count()) == (3, 2)


def test_append_rejects_duplicate_load_and_schema_mismatch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(2), "first")
    with pytest.raises(ValueError, match="already in the table"):
        table.append(spark.range(2), "first")
    with pytest.raises(ValueError, match="but the table has"):
        table.append(spark.range(2).toDF("other"), "second")
    assert table.read().count() == 2


def test_append_load_keeps_surrogate_keys_contiguous_and_recovers_from_failure(
    spark, odd_dir, tmp_path
):
    source = SourceViews.of(spark, odd_dir).source
    fact_table = VersionedTable(spark, str(tmp_path))

    def append_batch(load_name, condition):
        channel_dfs = (
            source.read(channel.source_table, INGESTION_COLUMNS).filter(condition)
            for channel in CHANNELS
        )
        return facts.append_load(fact_table, load_name, *channel_dfs)

    append_batch("1 early", "year(LoadedAt) < 2013")
    initial_rows = fact_table.read().collect()
    with stopping_before_the_record():
        append_batch("2 late", "year(LoadedAt) >= 2013")
    assert_same_rows(fact_table.read().collect(), initial_rows)

    commit = append_batch("2 late", "year(LoadedAt) >= 2013")
    assert append_batch("2 late", "year(LoadedAt) >= 2013") is None
    assert_same_rows(
        fact_table.read().filter("load = '1 early'").collect(), initial_rows
    )
    assert_matches_sql(
        fact_table.read().drop("VendaKey", "load"),
        load_sql_definitions()["unified_lines"],
        odd_dir,
    )
    assert sorted(row.VendaKey for row in fact_table.read().collect()) == list(
        range(1, commit.rows + 1)
    )
    key_ranges = sorted(facts.summarize_loads(fact_table).collect())
    assert [row.first_key for row in key_ranges] == [
        1,
        *(row.last_key + 1 for row in key_ranges[:-1]),
    ]


def test_merge_load_handles_out_of_order_and_overlapping_batches(
    spark, odd_dir, tmp_path
):
    deliveries = SourceViews.of(spark, odd_dir).deliveries
    table = facts.current_lines_table(spark, str(tmp_path))
    for condition in (
        "year(LoadedAt) > 2013",
        "year(LoadedAt) < 2012",
        "year(LoadedAt) BETWEEN 2011 AND 2014",
    ):
        facts.merge_load(table, condition, deliveries.filter(condition))
    assert_matches_sql(table.read(), load_sql_definitions()["fact_upsert"], odd_dir)


def test_merge_load_reports_change_counts_and_recovers_from_failure(
    spark, views_of, tmp_path
):
    table = facts.current_lines_table(spark, str(tmp_path))
    later_load_time = datetime(2013, 6, 1)
    initial_rows = [line("kept", RevisionNumber=2), line("revised"), line("copied")]
    updates = views_of(
        internet_sales=[
            line("kept", SalesAmount=1, LoadedAt=later_load_time),
            line("revised", SalesAmount=2, RevisionNumber=2),
            line("copied"),
        ],
        reseller_sales=[line("kept", SalesAmount=None)],
    ).deliveries
    facts.merge_load(table, "first", views_of(internet_sales=initial_rows).deliveries)
    with stopping_before_the_record():
        facts.merge_load(table, "second", updates)
    assert [row.SalesAmount for row in table.read().collect()] == [100] * 3

    commit = facts.merge_load(table, "second", updates)
    assert (commit.inserted, commit.updated) == (1, 1)
    assert facts.merge_load(table, "second", updates) is None
    assert sorted(
        table.read().select("Canal", "SalesOrderNumber", "SalesAmount").collect()
    ) == [
        ("Internet", "copied", 100),
        ("Internet", "kept", 100),
        ("Internet", "revised", 2),
        ("Reseller", "kept", 0),
    ]


def test_mart_update_is_idempotent_and_changes_only_affected_periods(
    spark, views_of, tmp_path
):
    mart = QuarterlyMart(spark, str(tmp_path))
    mart.apply(
        "first",
        views_of(
            internet_sales=[line(OrderDateKey=20100105), line(OrderDateKey=20110105)]
        ).sales,
    )
    updates = views_of(
        internet_sales=[
            line(OrderDateKey=20100301, SalesAmount=300),
            line(OrderDateKey=20140105),
        ]
    ).sales
    commit = mart.apply("second", updates)
    assert (commit.inserted, commit.updated) == (1, 1)
    assert mart.apply("second", updates) is None
    assert sorted(mart.read().collect()) == [
        (2010, 1, "Internet", 400, 280, 2, 200, 60, 1),
        (2011, 1, "Internet", 100, 40, 1, 100, 40, 0),
        (2014, 1, "Internet", 100, 40, 1, 100, 40, 1),
    ]


def test_revision_after_month_close_moves_revenue_between_months(views_of):
    late_revision = line(
        RevisionNumber=2,
        OrderDateKey=20130201,
        SalesAmount=70,
        LoadedAt=datetime(2013, 3, 1),
    )
    restated_df = month_close_restatement(
        views_of(internet_sales=[line(), line(), late_revision]).deliveries
    )
    assert sorted(restated_df.collect()) == [
        ("Internet", 2013, 1, 1, 0, 100, 0, -100),
        ("Internet", 2013, 2, 0, 1, 0, 70, 70),
    ]


def test_arrival_completeness_increases_with_allowed_lateness(views_of):
    arrivals = [
        line(f"SO{day}", SalesAmount=day, LoadedAt=datetime(2013, 1, day, 23))
        for day in (14, 15, 22, 29)
    ]
    deliveries = views_of(
        internet_sales=[*arrivals, line("undated", OrderDateKey=0)]
    ).deliveries
    assert sorted(arrival_completeness(deliveries, waits=[7, 0, 14]).collect()) == [
        ("Internet", 0, 2, 29, 50, 36.25),
        ("Internet", 7, 3, 51, 75, 63.75),
        ("Internet", 14, 4, 80, 100, 100),
    ]


def test_redeliveries_and_placeholder_dates_do_not_count_as_late(views_of):
    rows = [
        line(),
        line(LoadedAt=datetime(2013, 2, 20)),
        line("unknown day", OrderDateKey=19000101),
    ]
    assert arrival_completeness(
        views_of(internet_sales=rows).deliveries, [0]
    ).collect() == [("Internet", 0, 1, 100, 100, 100)]
