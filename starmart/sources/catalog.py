"""Publish tables to the Spark catalog for SQL access."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import format_iso_date
from starmart.sources.folder import Folder
from starmart.sources.layer import (
    TableVersion,
    MissingTableError,
    ParquetLayer,
    StagedTable,
    TableWriteReport,
    write_with_metrics,
)
from starmart.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class TableExistsError(RuntimeError):
    """Raised when publishing to an existing table with `if_exists="fail"`. The table is left unchanged."""


class Database(Protocol):
    """Interface for a SQL database that tables are published to."""

    def publish(
        self,
        rows: DataFrame,
        table: str,
        if_exists: str = "replace",
        partition_by: Sequence[str] = (),
        figures: Mapping[str, str] | None = None,
    ) -> TableWriteReport:
        """Write `rows` to `table`, with dates as strings. `if_exists` is `replace`, `append` or `fail`."""

    def stage(
        self,
        rows: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        figures: Mapping[str, str] | None = None,
    ) -> StagedTable:
        """Write replacement data to staging, leaving the published table unchanged until commit."""

    def read(self, table: str) -> DataFrame:
        """Read a published table."""


def get_save_mode(if_exists: str) -> str:
    if if_exists not in _SAVE_MODES:
        raise ValueError(
            f"if_exists must be one of {', '.join(_SAVE_MODES)}, not {if_exists!r}"
        )
    return _SAVE_MODES[if_exists]


def format_dates_for_export(rows: DataFrame) -> DataFrame:
    """Format all date and timestamp columns as `yyyy-MM-dd` strings for compatibility with dashboard tools."""
    date_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("date", "timestamp", "timestamp_ntz")
    ]
    return (
        rows.withColumns({name: format_iso_date(f"`{name}`") for name in date_columns})
        if date_columns
        else rows
    )


class SparkDatabase:
    """A Spark catalog database backed by a `ParquetLayer` under `path`.

    The files are the source of truth: tables published by an earlier application are re-registered on
    first use, so this also works without a metastore.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        # Qualify the path because the catalog resolves relative paths against its own warehouse directory.
        uri = Folder(spark, path).uri()
        self._files = ParquetLayer(spark, uri)
        self._registered: dict[str, TableVersion] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(uri)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> SparkDatabase:
        """Create an empty database whose files are deleted when the application exits."""
        return cls(spark, f"starmart_{uuid.uuid4().hex}", create_scratch_dir(spark))

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.name}`.`{table}`"

    def publish(
        self,
        rows: DataFrame,
        table: str,
        if_exists: str = "replace",
        partition_by: Sequence[str] = (),
        figures: Mapping[str, str] | None = None,
    ) -> TableWriteReport:
        """Write `rows` to `table`, with dates as strings. `if_exists` is `replace`, `append` or `fail`."""
        mode = get_save_mode(if_exists)
        if if_exists == "replace" or not self._register(table):
            return self.stage(rows, table, partition_by, figures).commit()
        if if_exists == "fail":
            raise TableExistsError(f"{self.full_name(table)} already exists")

        def append(df: DataFrame) -> None:
            df.write.saveAsTable(
                self.full_name(table), "parquet", mode, list(partition_by) or None
            )

        report = write_with_metrics(
            format_dates_for_export(rows), table, append, figures
        )
        # A streaming query writes from its own session, so refresh this session's stale file listing.
        self.spark.catalog.refreshTable(self.full_name(table))
        log.info("Appended to %s: %s", self.full_name(table), report)
        return report

    def stage(
        self,
        rows: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        figures: Mapping[str, str] | None = None,
    ) -> StagedTable:
        """Write `rows` to a new directory, with dates as strings. Committing points the catalog entry at it."""
        staged = self._files.stage(
            format_dates_for_export(rows), table, figures, partition_by=partition_by
        )

        def commit_and_register() -> None:
            staged.switch()
            self._register(table)
            log.info("Published %s: %s", self.full_name(table), staged.report)

        return StagedTable(staged.report, commit_and_register)

    def read(self, table: str) -> DataFrame:
        """Read a published table. Partition columns come last."""
        if not self._register(table):
            raise MissingTableError(f"{self.full_name(table)} has not been published")
        return self.spark.table(self.full_name(table))

    def tables(self) -> list[str]:
        """Register all published tables in the catalog and return their names."""
        return [table for table in self._files.tables() if self._register(table)]

    def _register(self, table: str) -> bool:
        """Ensure the table's latest version is registered in the catalog. Return False if no version exists."""
        version = self._files.edition(table)
        if version and version != self._registered.get(table):
            self._point_at(table, version)
            self._registered[table] = version
        return version is not None

    def _point_at(self, table: str, version: TableVersion) -> None:
        """Point the table's catalog entry at `version`.

        If the registered and new versions are unpartitioned and share a schema, update the location in place.
        Otherwise, create a staging table, drop the old table and rename the staging table to replace it.
        """
        name, sql = self.full_name(table), self.spark.sql
        location = _quote_sql_string(self._files.path(f"{table}/{version.folder}"))
        previous = self._registered.get(table)
        if (
            previous
            and previous.schema == version.schema
            and not previous.partition_by + version.partition_by
        ):
            sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        staging_table = self.full_name(f"next_{uuid.uuid4().hex}")
        partition_clause = (
            f"PARTITIONED BY (`{'`, `'.join(version.partition_by)}`)"
            if version.partition_by
            else ""
        )
        sql(
            f"CREATE TABLE {staging_table} ({version.schema}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_clause:
            sql(f"ALTER TABLE {staging_table} RECOVER PARTITIONS")
        sql(f"DROP TABLE IF EXISTS {name}")
        sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def publish_and_read(rows: DataFrame, table: str) -> DataFrame:
    """Publish `rows` to a temporary database and read them back by name."""
    database = SparkDatabase.temporary(rows.sparkSession)
    database.publish(rows, table)
    return database.read(table)
