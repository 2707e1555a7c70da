"""Build, update, and query a sales warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.channels import CHANNELS
from starmart.functions.labels import AbcThresholds
from starmart.incremental import facts
from starmart.incremental.seasonality import QuarterlyMart
from starmart.operators.extract import REPORTING_YEARS
from starmart.operators.marts import ABC_MART
from starmart.plans.refresh import STAGES, RefreshError, Warehouse, refresh
from starmart.quality.inventory import build_inventory
from starmart.registry import (
    discover_queries,
    parameters,
    parse_parameters,
    supports_warehouse,
)
from starmart.reports.abc import summarize_classes
from starmart.reports.headline import summarize_channels, compute_sales_kpis
from starmart.session import build_session
from starmart.sources.catalog import SparkDatabase
from starmart.sources.jdbc import (
    WAREHOUSE_TABLE_NAMES,
    DatabaseError,
    JdbcDatabase,
    JdbcSource,
)
from starmart.sources.layer import MissingTableError
from starmart.sources.parquet import ParquetSource
from starmart.sources.versioned import VersionedTable
from starmart.streaming import lines, orders, revenue
from starmart.streaming.feed import read_sales_stream
from starmart.views import SourceViews, StoredViews

log = logging.getLogger(__name__)

LOADS = ("append", "merge", "seasonality")
STREAMS = (
    "clean-sales",
    "distinct-lines",
    "order-totals",
    "daily-revenue",
    "abc-curve",
    "target-progress",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except (RefreshError, MissingTableError, DatabaseError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(options.conf))


def _read_settings(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _connect_database(spark: SparkSession, settings: dict) -> JdbcDatabase:
    url = settings.pop("url")
    connections = settings.pop("connections", JdbcDatabase.connections)
    return JdbcDatabase(
        spark, url, {name: str(value) for name, value in settings.items()}, connections
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = _get_spark_session(options)
    database = (
        _connect_database(spark, _read_settings(options.publish_jdbc))
        if options.publish_jdbc
        else options.database
    )
    return Warehouse.at(spark, options.warehouse, database)


def _run_refresh(options: argparse.Namespace) -> None:
    """Rebuild all warehouse layers or a single layer."""
    warehouse, source, extracts = _open_warehouse(options), None, {}
    if options.source:
        source = ParquetSource(warehouse.spark, options.source)
    elif options.source_jdbc:
        settings = _read_settings(options.source_jdbc)
        table_names = settings.pop("tables", {})
        queries = settings.pop("extracts", {})
        source = JdbcSource(
            _connect_database(warehouse.spark, settings),
            {**WAREHOUSE_TABLE_NAMES, **table_names},
        )
        extracts = {
            table: source.custom_extract(**query) for table, query in queries.items()
        }
    refresh(
        warehouse,
        source,
        options.stage,
        tuple(options.years),
        AbcThresholds(*options.abc_limits),
        extracts,
    )


def _show_status(options: argparse.Namespace) -> None:
    """Show the refresh history, published tables and sales KPIs."""
    warehouse = _open_warehouse(options)
    warehouse.history().orderBy("attempt", ascending=False).show(truncate=False)
    tables = warehouse.tables("refined")
    sales = warehouse.sales()
    for report in (
        build_inventory(tables),
        compute_sales_kpis(sales),
        summarize_channels(sales),
        summarize_classes(tables[ABC_MART]),
    ):
        report.show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    """Run one query."""
    query = discover_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"Unknown query {options.name!r}; `starmart list` names them all"
        )
    if options.warehouse and not supports_warehouse(query):
        raise ValueError(f"{options.name} reads the source tables; give --source")
    query_params = parse_parameters(query, dict(options.set))
    spark = _get_spark_session(options)
    if options.warehouse and not StoredViews(spark, options.warehouse).exist():
        raise MissingTableError(f"No star has been published under {options.warehouse}")
    _write_or_show(
        query(spark, options.warehouse or options.source, **query_params),
        options.output,
    )


def _read_table(options: argparse.Namespace) -> None:
    """Show or export the latest committed version of a table written by an incremental or streaming job."""
    df = VersionedTable(_get_spark_session(options), options.table).read()
    _write_or_show(
        orders.order_totals(df) if orders.is_order_totals_table(df) else df,
        options.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _list_queries(_options: argparse.Namespace) -> None:
    """List the queries and their parameters. Queries marked * also run on a refreshed warehouse."""
    for name, query in discover_queries().items():
        defaults = "".join(
            f" [{parameter}={default}]"
            for parameter, default in parameters(query).items()
        )
        print(
            f"{name}{'*' if supports_warehouse(query) else ''}: {inspect.getdoc(query).splitlines()[0]}{defaults}"
        )


def _run_load(options: argparse.Namespace) -> None:
    """Load a batch of order lines into a stored table. Batches that were already loaded are skipped."""
    spark = _get_spark_session(options)
    source_views = SourceViews(ParquetSource(spark, options.source))
    match options.job:
        case "append":
            channel_dfs = (source_views.raw(channel.raw_table) for channel in CHANNELS)
            facts.append_load(
                VersionedTable(spark, options.table),
                options.name,
                *channel_dfs,
                whole_files=True,
            )
        case "merge":
            facts.merge_load(
                facts.current_lines_table(spark, options.table),
                options.name,
                source_views.deliveries,
            )
        case "seasonality":
            QuarterlyMart(spark, options.table).apply(options.name, source_views.sales)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as order line files arrive."""
    spark = _get_spark_session(options)
    job_dir = options.folder
    trigger_interval = options.every
    source = ParquetSource(spark, options.source)
    stream = read_sales_stream(source, options.files_per_batch)
    match options.job:
        case "clean-sales":
            job = lines.start_clean_sales_stream(stream, job_dir, trigger_interval)
        case "distinct-lines":
            job = lines.start_dedup_stream(stream, job_dir, trigger_interval)
        case "order-totals":
            job = orders.start_order_totals_stream(stream, job_dir, trigger_interval)
        case "daily-revenue":
            job = revenue.start_daily_revenue_stream(
                stream, SourceViews(source).territories, job_dir, trigger_interval
            )
        case "abc-curve":
            database = SparkDatabase(spark, options.database, f"{job_dir}/published")
            job = revenue.start_abc_curve_stream(
                stream, database, job_dir, trigger_interval
            )
        case "target-progress":
            job = revenue.start_target_progress_stream(
                stream, source.read("sales_target"), job_dir, trigger_interval
            )
    job.query.awaitTermination()


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", **key_value_kwargs, help="override a Spark setting")
    subparsers = parser.add_subparsers(required=True)
    source_help = "the folder of source tables"
    jdbc_help = "a JSON file with the url and other JDBC options of"
    output_help = "a new folder to write the rows to as Parquet, instead of showing the first of them"

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_warehouse_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the layers"
        )
        subparser.add_argument(
            "--database",
            default="starmart",
            help="the catalog database that the star is published to",
        )
        subparser.add_argument(
            "--publish-jdbc",
            metavar="FILE",
            help=f"{jdbc_help} a database to publish to instead",
        )

    command = add_command("refresh", _run_refresh)
    add_warehouse_options(command)
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument("--source", help=source_help)
    source_group.add_argument(
        "--source-jdbc", metavar="FILE", help=f"{jdbc_help} the source database"
    )
    command.add_argument(
        "--stage",
        choices=STAGES,
        help="run only this stage, from the stored layer before it",
    )
    command.add_argument(
        "--years", nargs=2, type=int, default=REPORTING_YEARS, metavar=("FIRST", "LAST")
    )
    command.add_argument(
        "--abc-limits", nargs=2, type=float, default=AbcThresholds(), metavar=("A", "B")
    )

    add_warehouse_options(add_command("status", _show_status))
    add_command("list", _list_queries)

    command = add_command("query", _run_query)
    command.add_argument("name")
    input_group = command.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--source", help=source_help)
    input_group.add_argument("--warehouse", help="the folder of a refreshed warehouse")
    command.add_argument(
        "--set", **key_value_kwargs, help="change a parameter of the query"
    )
    command.add_argument("--output", help=output_help)

    command = add_command("read", _read_table)
    command.add_argument(
        "--table", required=True, help="the folder of the stored table"
    )
    command.add_argument("--output", help=output_help)

    command = add_command("load", _run_load)
    command.add_argument("job", choices=LOADS)
    command.add_argument(
        "--source",
        required=True,
        help="a folder whose two sales tables hold just this delivery",
    )
    command.add_argument(
        "--table", required=True, help="the folder of the stored table"
    )
    command.add_argument(
        "--name", required=True, help="a name that no other delivery has"
    )

    command = add_command("stream", _run_stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("--source", required=True, help=source_help)
    command.add_argument(
        "--folder", required=True, help="the folder for the job's checkpoint and tables"
    )
    command.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it the job catches up and stops",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of each channel in one batch",
    )
    command.add_argument(
        "--database",
        default="starmart",
        help="the catalog database that abc-curve publishes to",
    )
    return parser
