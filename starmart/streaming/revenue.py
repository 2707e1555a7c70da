"""Streaming jobs that maintain revenue metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import AbcThresholds
from starmart.functions.money import MONEY_TOTAL_TYPE, cast_money_total, total
from starmart.operators import marts
from starmart.operators.clean import clean_lines
from starmart.operators.joins import broadcast_if_small
from starmart.operators.ordered import running_totals
from starmart.reports.targets import get_valid_targets
from starmart.sources.catalog import Database
from starmart.sources.scratch import checkpointed
from starmart.sources.versioned import VersionedTable, add_stored_metrics
from starmart.streaming.feed import RunningJob, make_idempotent_batch_writer, start

_DAY_KEYS = ("order_day", "Canal", "GrupoTerritorio")
_DAY_METRICS = {
    "line_count": "bigint",
    "late_lines": "bigint",
    "revenue": MONEY_TOTAL_TYPE,
    "profit": MONEY_TOTAL_TYPE,
}
_MONTH_KEYS = ("Canal", "Ano", "Mes")


def start_daily_revenue_stream(
    stream_df: DataFrame,
    territories_df: DataFrame,
    folder: str,
    every: str | None = None,
    late_after_days: int = 7,
) -> RunningJob:
    """Maintain line counts, late line counts, revenue and profit by order day, channel and territory group.

    Each micro-batch adds its totals to the stored ones. A streaming aggregation would duplicate these few rows
    in state, spread over one state store per shuffle partition.
    """
    table = VersionedTable(
        stream_df.sparkSession,
        f"{folder}/daily",
        keys=_DAY_KEYS,
        partition_by="year(order_day)",
    )
    territory_groups_df = territories_df.selectExpr(
        "TerritorioKey AS SalesTerritoryKey", "GrupoTerritorio"
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_totals_df = batch_df.groupBy(*_DAY_KEYS).agg(
            F.expr("count(*) AS line_count"),
            F.expr(
                f"count_if(datediff(date(LoadedAt), order_day) > {late_after_days}) AS late_lines"
            ),
            total("SalesAmount").alias("revenue"),
            total("Lucro").alias("profit"),
        )
        matched_df = table.match(checkpointed(batch_totals_df), list(_DAY_METRICS))
        table.upsert(matched_df.withColumns(add_stored_metrics(_DAY_METRICS)), load_id)

    lines_df = (
        clean_lines(stream_df)
        .filter("OrderDate IS NOT NULL")
        .withColumnRenamed("OrderDate", "order_day")
        .join(broadcast_if_small(territory_groups_df), "SalesTerritoryKey", "left")
        .select(*_DAY_KEYS, "LoadedAt", "SalesAmount", "Lucro")
    )
    writer = lines_df.writeStream.foreachBatch(
        make_idempotent_batch_writer(table, upsert_batch)
    )
    return RunningJob(start(stream_df.sparkSession, writer, folder, every), table.read)


def start_abc_curve_stream(
    stream_df: DataFrame,
    database: Database,
    folder: str,
    every: str | None = None,
    thresholds: AbcThresholds = AbcThresholds(),
) -> RunningJob:
    """Republish the ABC classification after each micro-batch, using product totals held in streaming state.

    A single sale changes every cumulative share, so the whole table is overwritten. The overwrite is idempotent.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        abc_df = marts.classify_abc(checkpointed(batch_df), limits=thresholds)
        database.publish(
            abc_df.select(
                "ProdutoKey", "Receita", "Rank", "Receita_Pct_Acum", "Classe_ABC"
            ),
            table_name,
        )

    table_name = f"{marts.ABC_MART}_live"
    revenue_df = marts.revenue_by(
        stream_df.selectExpr("ProductKey AS ProdutoKey", "SalesAmount AS Receita")
    )
    writer = revenue_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return RunningJob(
        start(stream_df.sparkSession, writer, folder, every),
        partial(database.read, table_name),
    )


def start_target_progress_stream(
    stream_df: DataFrame,
    raw_targets_df: DataFrame,
    folder: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain each channel's monthly revenue, its target, and the arrival time when the target was first reached.

    An out-of-order file can move that time earlier or later, so revenue is stored in a ledger table by
    arrival time and each micro-batch recomputes only the affected months.
    """
    spark = stream_df.sparkSession
    ledger_table = VersionedTable(
        spark, f"{folder}/ledger", partition_by="Ano * 100 + Mes"
    )
    progress_table = VersionedTable(spark, f"{folder}/progress", keys=_MONTH_KEYS)
    targets_df = (
        get_valid_targets(raw_targets_df)
        .groupBy(*_MONTH_KEYS)
        .agg(cast_money_total("sum(TargetAmount)").alias("target_revenue"))
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_totals_df = checkpointed(
            batch_df.groupBy(*_MONTH_KEYS, "LoadedAt").agg(
                total("SalesAmount").alias("amount")
            )
        )
        if not ledger_table.has_load(load_id):
            ledger_table.append(batch_totals_df, load_id)
        month_predicate = _build_month_predicate(batch_totals_df)
        history_df = (
            ledger_table.read()
            .filter(month_predicate)
            .groupBy(*_MONTH_KEYS, "LoadedAt")
            .agg(total("amount").alias("amount"))
        )
        progress_table.upsert(
            _compute_target_progress(history_df, targets_df.filter(month_predicate)),
            load_id,
        )

    lines_df = (
        clean_lines(stream_df)
        .filter("Ano IS NOT NULL")
        .select(*_MONTH_KEYS, "LoadedAt", "SalesAmount")
    )
    writer = lines_df.writeStream.foreachBatch(
        make_idempotent_batch_writer(progress_table, upsert_batch)
    )
    return RunningJob(
        start(stream_df.sparkSession, writer, folder, every), progress_table.read
    )


def _build_month_predicate(df: DataFrame) -> str:
    """Build a SQL predicate for the calendar months in `df` that can be pushed down to Parquet scans."""
    months_by_year = (
        df.groupBy("Ano").agg(F.expr("array_join(collect_set(Mes), ', ')")).collect()
    )
    return (
        " OR ".join(
            f"(Ano = {year} AND Mes IN ({months}))" for year, months in months_by_year
        )
        or "false"
    )


def _compute_target_progress(history_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    return (
        running_totals(history_df, "amount", ["LoadedAt"], _MONTH_KEYS)
        .join(broadcast_if_small(targets_df), list(_MONTH_KEYS), "left")
        .groupBy(*_MONTH_KEYS)
        .agg(
            total("amount").alias("revenue"),
            F.expr("max(target_revenue) AS target_revenue"),
            F.expr(
                "min(LoadedAt) FILTER (WHERE running_total >= target_revenue) AS reached_at"
            ),
        )
    )
