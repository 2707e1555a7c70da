"""Streaming job that maintains per-order totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TOTAL_TYPE
from starmart.operators.clean import clean_lines
from starmart.operators.versions import VERSION
from starmart.sources.versioned import VersionedTable
from starmart.streaming.feed import RunningJob, make_idempotent_batch_writer, start

ORDER_KEYS = ("Canal", "SalesOrderNumber")
# Lines are bucketed into pages by line number. Most orders fit in one page; very large ones span many to avoid skew.
LINES_PER_PAGE = 8

# Metric name -> (SQL expression over the latest version of a line, data type of the order-level sum).
ORDER_METRICS = {
    "line_count": ("1", "bigint"),
    "revised_lines": ("int(RevisionNumber > 1)", "bigint"),
    "units": ("bigint(OrderQuantity)", "bigint"),
    "revenue": ("SalesAmount", MONEY_TOTAL_TYPE),
    "profit": ("Lucro", MONEY_TOTAL_TYPE),
}


def start_order_totals_stream(
    stream_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain each order's line count, units, revenue and profit using the latest version of each line.

    The streaming state holds the latest version of every line, keyed by order and page. Each micro-batch looks up
    only the affected pages and appends their new totals, which supersede the old ones at read time (merge-on-read).
    The cost of a batch therefore scales with its size rather than with the length of the history.
    """
    table = VersionedTable(stream_df.sparkSession, f"{folder}/orders")
    write_batch = make_idempotent_batch_writer(
        table, partial(table.append_compacting, compact=_get_latest_pages)
    )
    writer = (
        _aggregate_page_totals(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return RunningJob(
        start(stream_df.sparkSession, writer, folder, every),
        lambda: order_totals(table.read()),
    )


def is_order_totals_table(df: DataFrame) -> bool:
    """Return whether `df` has the columns that identify a table written by `start_order_totals_stream`."""
    return {*ORDER_KEYS, "page", "rows_seen"} <= set(df.columns)


def order_totals(pages: DataFrame) -> DataFrame:
    """Aggregate the page totals written by `start_order_totals_stream` into one row per order."""
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, (_, dtype) in ORDER_METRICS.items()
    )
    return (
        _get_latest_pages(pages)
        .groupBy(*ORDER_KEYS)
        .agg(*sum_exprs, F.expr("max(last_loaded_at) AS last_loaded_at"))
    )


def _aggregate_page_totals(stream_df: DataFrame) -> DataFrame:
    """Compute each page's metrics and cumulative `rows_seen`. Superseded rows still count toward `last_loaded_at`."""
    version_fields = ", ".join(
        [*VERSION, *(f"{expr} AS {name}" for name, (expr, _) in ORDER_METRICS.items())]
    )
    lines_df = clean_lines(stream_df).selectExpr(
        *ORDER_KEYS,
        f"ceil(SalesOrderLineNumber / {LINES_PER_PAGE}) AS page",
        f"pmod(SalesOrderLineNumber, {LINES_PER_PAGE}) AS slot",
        f"struct({version_fields}) AS version",
    )
    slots = range(LINES_PER_PAGE)
    pages_df = lines_df.groupBy(*ORDER_KEYS, "page").agg(
        F.expr("count(*) AS rows_seen"),
        F.expr("max(version.LoadedAt) AS last_loaded_at"),
        *(
            F.expr(f"max(if(slot = {slot}, version, NULL)) AS line_{slot}")
            for slot in slots
        ),
    )
    sum_exprs = (
        f"CAST({' + '.join(f'coalesce(line_{slot}.{name}, 0)' for slot in slots)} AS {dtype}) AS {name}"
        for name, (_, dtype) in ORDER_METRICS.items()
    )
    return pages_df.selectExpr(
        *ORDER_KEYS, "page", "rows_seen", *sum_exprs, "last_loaded_at"
    )


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    latest = F.max(F.struct("rows_seen", *ORDER_METRICS, "last_loaded_at")).alias(
        "latest"
    )
    return (
        pages.groupBy(*ORDER_KEYS, "page")
        .agg(latest)
        .select(*ORDER_KEYS, "page", "latest.*")
    )
