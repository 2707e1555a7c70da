"""Working storage that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from starmart.session import map_concurrently
from starmart.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CHECKPOINT_DIR_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if not checkpoint_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            checkpoint_dir = Folder(spark, tempfile.gettempdir()).create_temporary(
                "starmart"
            )
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).create_temporary("starmart")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, so that downstream steps and task retries all see the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, checkpointed, dfs)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so Spark has accurate size statistics. Use instead of `checkpointed` in loops.

    A checkpoint inherits the size estimate of its source plan, and joins multiply estimates. After a
    dozen iterations they have millions of digits, and planning the next iteration takes minutes.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
