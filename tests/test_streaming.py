"""Test that each stream matches its SQL definition after out-of-order batches, failures and restarts."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from starmart.definitions import load_sql_definitions
from starmart.sources.catalog import SparkDatabase
from starmart.sources.layer import ParquetLayer
from starmart.sources.versioned import VersionedTable
from starmart.streaming import lines, orders, revenue
from starmart.streaming.feed import read_sales_stream
from starmart.views import SourceViews
from tests.builders import deliver, line, generate_dirty_tables, write_sources
from tests.compare import assert_matches_sql

SALES_TABLES = ("internet_sales", "reseller_sales")


class StreamingHarness:
    """Run a streaming job against a source whose shuffled sales lines arrive in three batches."""

    def __init__(self, spark, folder, name):
        self.name = name
        self.tables = generate_dirty_tables()
        self.source_dir = write_sources(
            folder / "source", **{**self.tables, **self.delivery(0)}
        )
        views = SourceViews.of(spark, self.source_dir)
        job_dir = str(folder / "job")
        database = SparkDatabase.temporary(spark)
        targets_df = views.source.read("sales_target")
        stream_df = read_sales_stream(views.source, files_per_batch=1)
        self.start = {
            "stream_clean_sales": lambda **kwargs: lines.start_clean_sales_stream(
                stream_df, job_dir, **kwargs
            ),
            "stream_distinct_lines": lambda: lines.start_dedup_stream(
                stream_df, job_dir
            ),
            "stream_daily_revenue": lambda: revenue.start_daily_revenue_stream(
                stream_df, views.territories, job_dir
            ),
            "stream_order_totals": lambda: orders.start_order_totals_stream(
                stream_df, job_dir
            ),
            "stream_abc_curve": lambda: revenue.start_abc_curve_stream(
                stream_df, database, job_dir
            ),
            "stream_target_progress": lambda: revenue.start_target_progress_stream(
                stream_df, targets_df, job_dir
            ),
        }[name]

    def delivery(self, batch_index):
        return {table: self.tables[table][batch_index::3] for table in SALES_TABLES}

    def deliver(self, batch_index):
        for table, rows in self.delivery(batch_index).items():
            deliver(self.source_dir, table, rows)

    def check(self, actual_df):
        assert_matches_sql(
            actual_df, load_sql_definitions()[self.name], self.source_dir
        )


def inject_failure(owner, method: str, fail_on_call: int, completed: bool):
    """Patch a method to raise on the given call (1-based), running the original first if `completed` is true."""
    original, calls = getattr(owner, method), []

    def failing_method(*args, **kwargs):
        calls.append(method)
        result = (
            original(*args, **kwargs)
            if completed or len(calls) != fail_on_call
            else None
        )
        if len(calls) == fail_on_call:
            raise InterruptedError("stopped by the test")
        return result

    return mock.patch.object(owner, method, failing_method)


@pytest.mark.parametrize(
    ("name", "owner", "method", "call", "completed"),
    [
        ("stream_distinct_lines", VersionedTable, "record", 1, False),
        ("stream_distinct_lines", VersionedTable, "record", 1, True),
        ("stream_daily_revenue", VersionedTable, "record", 1, False),
        ("stream_daily_revenue", VersionedTable, "record", 1, True),
        ("stream_order_totals", VersionedTable, "record", 1, False),
        ("stream_order_totals", VersionedTable, "record", 1, True),
        ("stream_target_progress", VersionedTable, "record", 2, False),
        ("stream_abc_curve", SparkDatabase, "publish", 1, True),
    ],
)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, tmp_path, name, owner, method, call, completed
):
    harness = StreamingHarness(spark, tmp_path, name)
    harness.check(harness.start().finish())
    harness.deliver(1)
    with inject_failure(owner, method, call, completed), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        harness.start().finish()
    harness.deliver(2)
    harness.check(harness.start().finish())


def test_clean_sales_stream_resumes_and_processes_new_files_while_running(
    spark, tmp_path
):
    harness = StreamingHarness(spark, tmp_path, "stream_clean_sales")
    harness.start().finish()
    harness.deliver(1)
    job = harness.start(every="100 milliseconds")
    try:
        harness.deliver(2)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    harness.check(job.read())


def test_dedup_stream_drops_redelivered_rows(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "stream_distinct_lines")
    harness.deliver(0)
    harness.check(harness.start().finish())


def test_abc_curve_stays_readable_when_republish_fails(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "stream_abc_curve")
    job = harness.start()
    rows_before = sorted(job.finish().collect())
    harness.deliver(1)
    with inject_failure(ParquetLayer, "stage", 1, completed=True), pytest.raises(
        StreamingQueryException
    ):
        harness.start().finish()
    assert sorted(job.read().collect()) == rows_before


@pytest.mark.parametrize("history", [200, 2000])
def test_order_totals_update_incrementally_regardless_of_history_size(
    spark, tmp_path, history
):
    source_dir = write_sources(
        tmp_path / "source", internet_sales=[line(f"SO{n}") for n in range(history)]
    )
    stream_df = read_sales_stream(SourceViews.of(spark, source_dir).source)
    folder = str(tmp_path / "job")
    orders.start_order_totals_stream(stream_df, folder).finish()
    deliver(
        source_dir,
        "internet_sales",
        [line("SO7", RevisionNumber=2, SalesAmount=5), line("new")],
    )
    with mock.patch.object(
        VersionedTable,
        "_scan",
        side_effect=AssertionError("The batch read stored rows"),
    ):
        job = orders.start_order_totals_stream(stream_df, folder)
        job.query.awaitTermination()
    assert job.query.lastProgress.stateOperators[0].numRowsUpdated == 2
    assert VersionedTable(spark, f"{folder}/orders").latest().inserted == 2
    assert job.read().selectExpr("count(*)", "sum(revenue)").first() == (
        history + 1,
        100 * history + 5,
    )
