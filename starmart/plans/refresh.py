"""The warehouse definition and full refresh orchestration."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.labels import AbcThresholds
from starmart.operators import extract, star
from starmart.plans import layers
from starmart.session import map_concurrently
from starmart.sources.catalog import Database, SparkDatabase
from starmart.sources.folder import Folder
from starmart.sources.layer import ParquetLayer, TableWriteReport
from starmart.sources.schemas import Source
from starmart.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

LAYER_TABLES = {
    "raw": layers.RAW_TABLES,
    "trusted": layers.TRUSTED_TABLES,
    "refined": layers.REFINED_TABLES,
}
STAGES = tuple(LAYER_TABLES)


@dataclass(frozen=True)
class StageResult:
    """The result of a stage. Its status is `ok`, `failed`, or `skipped` after an upstream failure."""

    stage: str
    status: str
    seconds: float | None = None
    error: str | None = None
    tables: list[TableWriteReport] = field(default_factory=list)


class RefreshError(RuntimeError):
    """Raised when a stage fails. Upstream layers are intact, so the refresh can resume from that stage."""

    def __init__(self, failure: StageResult):
        super().__init__(f"The {failure.stage} stage failed: {failure.error}")
        self.failure = failure


@dataclass(frozen=True)
class Warehouse:
    """Storage for the three layers and the refresh history."""

    spark: SparkSession
    raw: ParquetLayer
    trusted: ParquetLayer
    refined: Database
    runs: Folder

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, database: str | Database = "starmart"
    ) -> Warehouse:
        """Return the warehouse under `root`. `database` is a database name in the Spark catalog, or another publish target."""
        if isinstance(database, str):
            database = SparkDatabase(spark, database, f"{root}/refined")
        raw = ParquetLayer(spark, f"{root}/raw")
        trusted = ParquetLayer(spark, f"{root}/trusted")
        return cls(spark, raw, trusted, database, Folder(spark, f"{root}/runs"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts for the lifetime of the application."""
        return cls.at(spark, create_scratch_dir(spark), f"starmart_{uuid.uuid4().hex}")

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """Read a layer's tables, keyed by name."""
        store = {"raw": self.raw, "trusted": self.trusted, "refined": self.refined}[
            layer
        ]
        return dict(
            zip(
                LAYER_TABLES[layer],
                map_concurrently(self.spark, store.read, LAYER_TABLES[layer]),
            )
        )

    def sales(self) -> DataFrame:
        """Read the published fact table with the schema that reports expect."""
        return star.restore_fact_schema(self.refined.read(star.FACT_TABLE))

    def history(self) -> DataFrame:
        """Return one row per stage of each recorded refresh. Attempts are numbered from 1."""
        return self._recorded_stages().drop("tables")

    def table_history(self) -> DataFrame:
        """Return one row per table that a refresh wrote or failed to extract, to track sizes and durations across runs."""
        return self._recorded_stages().selectExpr("attempt", "stage", "inline(tables)")

    def _recorded_stages(self) -> DataFrame:
        tables_ddl = "array<struct<table string, rows bigint, columns int, seconds double, error string>>"
        stages_ddl = f"array<struct<stage string, status string, seconds double, error string, tables {tables_ddl}>>"
        reader = self.spark.read.schema(
            f"attempt int, ended_at timestamp, outcome string, stages {stages_ddl}"
        )
        paths = [self.runs.path] if self.runs.last("*.json") else []
        return reader.json(paths).selectExpr(
            "attempt", "ended_at", "outcome", "inline(stages)"
        )

    def record(self, results: list[StageResult]) -> None:
        """Append a refresh run to the history."""
        attempt = int((self.runs.last("*.json") or "0").removesuffix(".json")) + 1
        run_record = {
            "attempt": attempt,
            "ended_at": datetime.now(timezone.utc).isoformat(),
            "outcome": (
                "ok" if all(result.status == "ok" for result in results) else "failed"
            ),
            "stages": [asdict(result) for result in results],
        }
        self.runs.create_text(
            f"{attempt:08d}.json", json.dumps(run_record, default=str)
        )


def refresh(
    warehouse: Warehouse,
    source: Source | None = None,
    stage: str | None = None,
    years: tuple[int, int] = extract.REPORTING_YEARS,
    limits: AbcThresholds = AbcThresholds(),
    extracts: Mapping[str, Callable[[Source], DataFrame]] | None = None,
) -> list[StageResult]:
    """Run the raw, trusted and refined stages in order, or only the given `stage`. Only the raw stage needs a `source`.

    Every run is recorded in the warehouse's history. The first failed stage aborts the run with
    `RefreshError`. Any failed extract fails the raw stage, as the next stage would otherwise mix
    new tables with a stale one. `extracts` overrides the default extracts by table name, or adds tables.
    """
    if stage not in (None, *STAGES):
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    if source is None and stage in (None, "raw"):
        raise ValueError("The raw stage needs a source")
    extracts = {
        **extract.EXTRACTS,
        "dim_date": partial(extract.calendar, years=years),
        **(extracts or {}),
    }
    jobs = {
        "raw": partial(layers.build_raw, source, warehouse.raw, extracts),
        "trusted": partial(layers.build_trusted, warehouse.raw, warehouse.trusted),
        "refined": partial(
            layers.build_refined, warehouse.trusted, warehouse.refined, limits
        ),
    }
    results, failure = [], None
    for name in [stage] if stage else STAGES:
        result = (
            StageResult(name, "skipped") if failure else _run_stage(name, jobs[name])
        )
        results.append(result)
        if result.status == "failed":
            failure = result
    warehouse.record(results)
    if failure:
        raise RefreshError(failure)
    return results


def _run_stage(stage: str, job: Callable[[], list[TableWriteReport]]) -> StageResult:
    start_time = time.monotonic()
    try:
        reports = job()
        error = (
            "; ".join(
                f"{report.table}: {report.error}" for report in reports if report.error
            )
            or None
        )
    except Exception as exc:
        log.exception("The %s stage raised an error", stage)
        reports, error = [], layers.format_error(exc)
    result = StageResult(
        stage,
        "failed" if error else "ok",
        time.monotonic() - start_time,
        error,
        reports,
    )
    log.info("Stage %s: %s after %.2f s", stage, result.status, result.seconds)
    return result
