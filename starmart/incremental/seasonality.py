"""Incrementally update the quarterly mart using only new order lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import cast_money_total
from starmart.operators.marts import QUARTER_KEYS, aggregate_quarterly_metrics
from starmart.sources.scratch import checkpointed
from starmart.sources.versioned import Commit, VersionedTable

log = logging.getLogger(__name__)

_SUM_COLUMNS = ("Receita", "Lucro")
_MEAN_COLUMNS = ("TicketMedio", "Margem_Pct")


class QuarterlyMart:
    """Unrounded aggregates by quarter and channel, persisted so that each load only processes its own order lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, keys=QUARTER_KEYS)

    def apply(self, load_name: str, sales: DataFrame) -> Commit | None:
        """Merge new lines into the affected quarters, however old. Returns None if the load was already committed."""
        if self.table.has_load(load_name):
            log.info("Load %s is already in the mart; skipped", load_name)
            return None
        matched_df = self.table.match(
            checkpointed(aggregate_quarterly_metrics(sales)),
            [*_SUM_COLUMNS, "QtdPedidos", *_MEAN_COLUMNS],
        )
        line_count = "(QtdPedidos + coalesce(stored.QtdPedidos, 0))"
        merged_columns = {
            **{
                name: cast_money_total(f"{name} + coalesce(stored.{name}, 0)")
                for name in _SUM_COLUMNS
            },
            **{
                name: F.expr(
                    f"({name} * QtdPedidos + coalesce(stored.{name} * stored.QtdPedidos, 0)) / {line_count}"
                )
                for name in _MEAN_COLUMNS
            },
            "QtdPedidos": F.expr(line_count),
            "last_load": F.lit(load_name),
            "last_load_lines": F.col("QtdPedidos"),
        }
        return self.table.upsert(matched_df.withColumns(merged_columns), load_name)

    def read(self) -> DataFrame:
        """Read the mart, with `added_lines` counting the order lines the latest load added to each period."""
        mart_df = self.table.read()
        added_lines = F.when(
            F.col("last_load") == self.table.latest().load, F.col("last_load_lines")
        ).otherwise(0)
        return mart_df.withColumn("added_lines", added_lines).drop(
            "last_load", "last_load_lines"
        )
