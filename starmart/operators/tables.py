"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.channels import TOTAL
from starmart.session import get_shuffle_partitions
from starmart.sources.schemas import ColumnTypes

# Target rows per task. Grouping or sorting this many narrow rows takes tens of megabytes of memory.
TASK_ROWS = 500_000


def create_literal_table(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[Sequence]
) -> DataFrame:
    """Create an inline table from one or more literal rows. Reading it does not require a Python worker."""
    row_params = [
        {f"r{r}c{c}": value for c, value in enumerate(row)}
        for r, row in enumerate(rows)
    ]
    row_exprs = (
        ", ".join(
            f"CAST(:{name} AS {dtype})" for name, dtype in zip(row, schema.values())
        )
        for row in row_params
    )
    params = {name: value for row in row_params for name, value in row.items()}
    return spark.sql(
        f"VALUES {', '.join(f'({row})' for row in row_exprs)}", args=params
    ).toDF(*schema)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    tables = list(tables)
    if len(tables) == 1:
        return tables[0]
    # Union as a balanced tree to keep the intermediate plans that Spark analyses small.
    middle = len(tables) // 2
    return union_by_name(tables[:middle]).unionByName(
        union_by_name(tables[middle:]), allowMissingColumns=True
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if it has too few partitions for the cluster. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def repartition_by_row_count(
    df: DataFrame, *keys: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by `keys` to at most about `TASK_ROWS` rows per partition before a high-cardinality aggregation.

    By default, Spark runs the partial aggregation in the upstream tasks regardless of their size, and the final
    aggregation in a fixed number of tasks. Triggers a count unless an approximate `row_count` is given.
    """
    num_partitions = math.ceil(
        (df.count() if row_count is None else row_count) / TASK_ROWS
    )
    return df.repartition(
        max(num_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    )


def add_placeholder_rows(df: DataFrame, **keys: Iterable) -> DataFrame:
    """Add a row for each key combination, with other columns null, so that empty groups appear in aggregations."""
    dtypes = dict(df.dtypes)
    placeholders = create_literal_table(
        df.sparkSession,
        {key: dtypes[key] for key in keys},
        itertools.product(*keys.values()),
    )
    return union_by_name([df, placeholders])


def add_total_channel(per_channel: DataFrame) -> DataFrame:
    """Duplicate each row under the `Total` channel so that one aggregation yields per-channel and overall metrics."""
    return per_channel.withColumn("Canal", F.expr(f"explode(array(Canal, '{TOTAL}'))"))
