"""A warehouse layer stored as Parquet tables."""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.sources.folder import Folder
from starmart.sources.schemas import to_ddl

log = logging.getLogger(__name__)

# Below this row count, the overhead of opening and scheduling a file outweighs the gain in parallelism.
MIN_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class TableWriteReport:
    """The result of a table write: row and column counts, custom metrics (`figures`) and duration, or the error."""

    table: str
    rows: int | None = None
    columns: int | None = None
    figures: Mapping[str, object] = field(default_factory=dict)
    seconds: float | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return "failed" if self.error else "ok"

    def __str__(self) -> str:
        return (
            self.error
            or f"{self.rows} rows, {self.columns} columns in {self.seconds:.2f} s"
        )


@dataclass(frozen=True)
class StagedTable:
    """A fully written table that is not visible to readers until `switch` is called."""

    report: TableWriteReport
    switch: Callable[[], None]

    def commit(self) -> TableWriteReport:
        self.switch()
        return self.report


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one complete table write: its directory, read schema, partition columns and run ID."""

    folder: str
    schema: str
    partition_by: list[str]
    run: str | None


class MissingTableError(LookupError):
    """Raised when a table has no committed version, or tables read together come from different runs."""


def write_with_metrics(
    rows: DataFrame,
    table: str,
    write_fn: Callable[[DataFrame], None],
    figures: Mapping[str, str] | None = None,
) -> TableWriteReport:
    """Call `write_fn` on `rows`, collecting the row count and the named SQL aggregates in `figures` in the same scan."""
    observation = Observation()
    start_time = time.monotonic()
    aggregates = (
        F.expr(f"{aggregate} AS `{name}`")
        for name, aggregate in (figures or {}).items()
    )
    write_fn(rows.observe(observation, F.expr("count(*) AS _rows"), *aggregates))
    metrics = dict(observation.get)
    return TableWriteReport(
        table,
        metrics.pop("_rows"),
        len(rows.columns),
        metrics,
        time.monotonic() - start_time,
    )


def get_max_rows_per_file(rows: DataFrame) -> int | None:
    """Return a per-file row limit that lets all cores read a written copy of `rows` in parallel.

    Without a limit, the output has no more files than the input, so a few large input files would leave most
    cores idle in every downstream stage. Return None if there are enough files or the source is not file-based.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if 0 < len(rows.inputFiles()) < num_cores:
        return max(math.ceil(rows.count() / num_cores), MIN_ROWS_PER_FILE)
    return None


class ParquetLayer:
    """A directory with one versioned Parquet table per subdirectory.

    Each write goes to a new directory and is committed by adding a manifest under `_editions`, so the previous
    version stays readable if a write fails or is still running. Concurrent writers are not supported. Nothing is
    ever deleted; `obsolete_folders` lists the directories that can be cleaned up.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def path(self, table: str) -> str:
        return f"{self._folder.path}/{table}"

    def edition(self, table: str) -> TableVersion | None:
        """Return the table's latest committed version, or None if it has none."""
        manifest = self._last_record(table)
        return (
            TableVersion(
                **json.loads(self._folder.read_text(f"{table}/_editions/{manifest}"))
            )
            if manifest
            else None
        )

    def holds(self, table: str) -> bool:
        return self._last_record(table) is not None

    def tables(self) -> list[str]:
        return [table for table in self._folder.names() if self.holds(table)]

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted versions. Call only when no write is in progress."""
        current_dirs = {(table, self.edition(table).folder) for table in self.tables()}
        all_dirs = [
            (table, folder)
            for table in self._folder.names()
            for folder in self._folder.names(table)
        ]
        return [
            self.path(f"{table}/{folder}")
            for table, folder in all_dirs
            if (table, folder) not in current_dirs
        ]

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table's latest version. Later writes do not affect the returned DataFrame."""
        return self.read_all([table])[table]

    def read_all(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read the latest versions of `tables`. Raise `MissingTableError` unless all exist and come from one run."""
        versions = {table: self.edition(table) for table in tables}
        if missing_paths := [
            self.path(table) for table, version in versions.items() if version is None
        ]:
            raise MissingTableError(f"No complete table at {', '.join(missing_paths)}")
        if len({version.run for version in versions.values()}) > 1:
            raise MissingTableError(
                f"The tables under {self._folder.path} are from different runs; build that layer again"
            )
        return {
            table: self.spark.read.schema(version.schema).parquet(
                self.path(f"{table}/{version.folder}")
            )
            for table, version in versions.items()
        }

    def stage(
        self,
        rows: DataFrame,
        table: str,
        figures: Mapping[str, str] | None = None,
        rows_per_file: int | None = None,
        partition_by: Sequence[str] = (),
        run: str | None = None,
    ) -> StagedTable:
        """Write `rows` as a new, uncommitted table version. See `write_with_metrics` for `figures`."""
        dtypes = dict(rows.dtypes)
        column_order = [
            *(name for name in dtypes if name not in partition_by),
            *partition_by,
        ]
        version = TableVersion(
            uuid.uuid4().hex,
            to_ddl({name: dtypes[name] for name in column_order}),
            list(partition_by),
            run,
        )
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}

        def write_parquet(df: DataFrame) -> None:
            df.write.options(**options).partitionBy(*partition_by).parquet(
                self.path(f"{table}/{version.folder}")
            )

        return StagedTable(
            write_with_metrics(rows, table, write_parquet, figures),
            partial(self._record, table, version),
        )

    def write(
        self,
        rows: DataFrame,
        table: str,
        figures: Mapping[str, str] | None = None,
        **options,
    ) -> TableWriteReport:
        """Write and commit `rows`, replacing any existing table of that name. `options` are passed to `stage`."""
        report = self.stage(rows, table, figures, **options).commit()
        log.info("Stored %s: %s", self.path(table), report)
        return report

    def _last_record(self, table: str) -> str | None:
        return self._folder.last(f"{table}/_editions/*.json")

    def _record(self, table: str, version: TableVersion) -> None:
        version_number = (
            int((self._last_record(table) or "0").removesuffix(".json")) + 1
        )
        manifest_dir = Folder(self.spark, self.path(f"{table}/_editions"))
        manifest_dir.create_text(
            f"{version_number:010d}.json", json.dumps(asdict(version))
        )
