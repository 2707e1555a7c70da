"""Test that results and row counts stay exact when tasks fail partway through and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starmart.operators import joins, ordered
from starmart.sources.layer import ParquetLayer
from starmart.sources.versioned import VersionedTable
from tests.compare import assert_same_rows

ROW_COUNT = 4000


@pytest.fixture
def numbers(spark, tmp_path):
    """Return IDs stored in four Parquet files. Each task reading them fails late in a file on its first attempt."""

    @F.udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a loss staged by the test")
        return True

    path = str(tmp_path / "numbers")
    spark.range(0, ROW_COUNT, 1, 4).write.parquet(path)
    return spark.read.parquet(path).filter(fail_on_first_attempt("id"))


@pytest.mark.parametrize("whole_files", [True, False])
def test_keys_stay_consecutive_and_rows_are_counted_once_on_retry(
    spark, numbers, tmp_path, whole_files
):
    layer = ParquetLayer(spark, str(tmp_path))
    report = layer.write(
        ordered.union_with_row_numbers([numbers], "key", whole_files=whole_files),
        "keyed",
    )
    keys, ids = zip(*layer.read("keyed").collect())
    assert (report.rows, sorted(keys), sorted(ids)) == (
        ROW_COUNT,
        list(range(1, ROW_COUNT + 1)),
        list(range(ROW_COUNT)),
    )


def test_running_totals_stay_exact_on_retry(numbers, as_if_large):
    result_df = ordered.running_totals(numbers, "id", ["id"]).drop("group_total")
    assert sorted(result_df.collect()) == [
        (n, n + 1, n * (n + 1) // 2) for n in range(ROW_COUNT)
    ]


def test_salted_lookup_does_not_drop_or_duplicate_rows_on_retry(
    spark, numbers, as_if_large
):
    df = joins.lookup(
        numbers.selectExpr("id", "id % 2 AS key"),
        spark.sql("SELECT 1 AS key, 'odd' AS name"),
        "key",
    )
    assert_same_rows(
        df.select("id", "name").collect(),
        [(n, "odd" if n % 2 else None) for n in range(ROW_COUNT)],
    )


def test_append_and_upsert_count_each_change_once_on_retry(spark, numbers, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), keys=["id"])
    assert table.append(numbers.filter("id < 3000"), "first").rows == 3000
    commit = table.upsert(numbers.filter("id >= 2000"), "second")
    assert (commit.inserted, commit.updated, table.read().count()) == (
        1000,
        1000,
        ROW_COUNT,
    )
