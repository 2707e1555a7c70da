"""Scalable ranking, running totals and gapless row numbering.

A standard window function processes each group in a single task. These operators split the rows into
blocks, process the blocks in parallel, and add offsets from the preceding blocks. Only the block
summary, which has one row per block, goes through a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import Dimension, broadcast_limit, salted_lookups
from starmart.operators.tables import union_by_name
from starmart.sources.scratch import checkpointed, checkpoint_all

# Small enough to balance load with many blocks per task; large enough that a billion rows need only ~30,000 blocks.
BLOCK_ROWS = 32_768
# Broadcast size of one block offset in bytes, excluding its file path.
OFFSET_BYTES = 48


def running_totals(
    rows: DataFrame,
    amount: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    total_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based `position`, plus the `running_total` (including the current row) and `group_total` of `amount`.

    Each column in `total_cols` is also summed per group, as `group_<column>`.

    `order` must be unique within each group, and the `by` columns must not be null. A global sort on
    the full sort key avoids skew from large groups or many ties in the leading sort column. Spark
    samples the data to choose range partition boundaries, so the sorted rows are checkpointed to
    ensure that both downstream branches see the same blocks.
    """
    sorted_df = checkpointed(
        rows.orderBy(*by, *order).withColumn("_place", F.monotonically_increasing_id())
    )
    with_blocks = sorted_df.selectExpr("*", f"_place div {BLOCK_ROWS} AS _block")
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    preceding_window = f"({partition_clause} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    agg_exprs = [
        "count(*) AS _rows",
        f"sum({amount}) AS _amount",
        *(f"sum({name}) AS {name}" for name in total_cols),
    ]
    block_totals = with_blocks.groupBy(*by, "_block").agg(*map(F.expr, agg_exprs))
    sum_type = dict(block_totals.dtypes)["_amount"]
    offsets = block_totals.selectExpr(
        *by,
        "_block",
        f"coalesce(sum(_rows) OVER {preceding_window}, 0) AS _rows_before",
        f"CAST(coalesce(sum(_amount) OVER {preceding_window}, 0) AS {sum_type}) AS _amount_before",
        f"CAST(sum(_amount) OVER ({partition_clause}) AS {sum_type}) AS group_total",
        *(
            f"sum({name}) OVER ({partition_clause}) AS group_{name}"
            for name in total_cols
        ),
    )
    block_window = (
        Window.partitionBy(*by, "_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.withColumns(
            {
                "_row": F.row_number().over(block_window),
                "_sum": F.sum(amount).over(block_window),
            }
        )
        .join(offsets, [*by, "_block"], "left")
        .selectExpr(
            *(f"`{name}`" for name in rows.columns),
            "_rows_before + _row AS position",
            f"CAST(_amount_before + coalesce(_sum, 0) AS {sum_type}) AS running_total",
            "group_total",
            *(f"group_{name}" for name in total_cols),
        )
    )


def exact_quantiles(
    histogram: DataFrame, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles per group from a histogram of distinct `value`s and their `count`.

    Returns one row for each k from 1 to `num_bins - 1`, with the smallest value whose cumulative
    share of the group is at least k / `num_bins`.
    """
    ranked = running_totals(histogram, "count", ["value"], by)
    candidates = ranked.selectExpr("*", f"explode(sequence(1, {num_bins})) AS part")
    return candidates.filter(
        f"part < {num_bins} AND (running_total - count) * {num_bins} < group_total * part"
        f" AND running_total * {num_bins} >= group_total * part"
    ).select(*by, "part", "value")


def union_with_row_numbers(
    tables: Sequence[DataFrame], name: str, first: int = 1, whole_files: bool = False
) -> DataFrame:
    """Union the tables and assign gapless row numbers in table order, without a global sort.

    A row's number is its index within its block plus the row count of all preceding blocks. Set
    `whole_files` only if every table is an unfiltered Parquet scan: each file is then a block, and the
    same files always produce the same numbers. Otherwise each block is a checkpointed partition.
    The rows are not shuffled as long as the block offsets can be broadcast.
    """
    if whole_files:
        position_exprs = [
            "_metadata.file_path AS _block",
            "_metadata.row_index AS _place",
        ]
    else:
        position_exprs = [
            "spark_partition_id() AS _block",
            f"monotonically_increasing_id() & {2**33 - 1} AS _place",
        ]
    tables = [
        table.selectExpr("*", f"{index} AS _table", *position_exprs)
        for index, table in enumerate(tables)
    ]
    if whole_files:
        offsets_bytes = sum(
            OFFSET_BYTES + len(path) for table in tables for path in table.inputFiles()
        )
    else:
        tables = checkpoint_all(*tables)
        offsets_bytes = OFFSET_BYTES * sum(
            table.rdd.getNumPartitions() for table in tables
        )

    block_keys = ["_table", "_block"]
    block_sizes = union_by_name(tables).groupBy(*block_keys).count()
    offsets = block_sizes.selectExpr(
        *block_keys, "sum(count) OVER (ORDER BY _table, _block) - count AS _before"
    )
    if offsets_bytes <= broadcast_limit(offsets.sparkSession):
        joined = union_by_name(
            table.join(F.broadcast(offsets), block_keys, "left") for table in tables
        )
    else:
        joined = salted_lookups(union_by_name(tables), [Dimension(offsets, block_keys)])
    return joined.selectExpr(
        f"{first}L + _before + _place AS {name}",
        "* EXCEPT (_table, _block, _place, _before)",
    )
