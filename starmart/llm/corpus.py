"""Shared Spark helpers for the corpus operators: input, intermediate tables, and joins that limit text shuffling."""

from __future__ import annotations

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import configured
from starmart.sources.scratch import materialize_as_parquet

Batches = Iterator[pa.RecordBatch]

PACKAGE_DIR = Path(__file__).resolve().parents[1]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
# Maximum number of 64-bit words in a membership filter, so it can be broadcast regardless of the key count.
FILTER_WORDS = 1 << 20
STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Keep batches small: the round trip to Python holds several copies of each one, all off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

_SHIP_PACKAGE_LOCK = threading.Lock()


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id_nulls_last() -> Column:
    """Return `doc_id` as a sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` references it per element."""
    return F.transform(F.array(value), body)[0]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, without requiring this package to be installed on the executors."""

    def run_task(batches: Batches) -> Batches:
        with task_memory():
            yield from func(batches)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(run_task, schema)


@contextmanager
def task_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator during a task, so Arrow and NumPy can reuse each other's freed memory.

    The worker outlives the task, so unused memory is released to the operating system on exit.
    """
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        pa.system_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured.

    The setting is not restored, because Spark reads it only when the caller executes the plan.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    archive_name = f"{PACKAGE_DIR.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        if not PACKAGE_DIR.is_dir() or any(
            path.endswith(f"/{archive_name}") for path in sc.listFiles
        ):
            return
        staging_dir = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
        staging_dir.mkdir()
        with zipfile.ZipFile(staging_dir / archive_name, "w") as archive:
            for module in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(str(staging_dir / archive_name))


def stored(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up the shuffle files used only by this step."""
    with configured(df.sparkSession, STEP_SETTINGS):
        return materialize_as_parquet(df)


def split_by_membership(
    df: DataFrame, keys_df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose integer `key` may be in `keys_df` and rows whose key is not.

    The bitmap filter's false positive rate grows with `keys_df` and approaches 100% at a few hundred million keys.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_mask")
    )
    probed = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_mask", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(might_match).drop("_word", "_mask"), probed.filter(
        ~might_match
    ).drop("_word", "_mask")


def join_findings(
    df: DataFrame, findings: DataFrame, filter_key: str, *other_keys: str
) -> DataFrame:
    """Left-join a materialized findings table. Rows ruled out by `split_by_membership` skip the shuffle."""
    candidates, unmatched = split_by_membership(df, findings, F.col(filter_key))
    return candidates.join(findings, [filter_key, *other_keys], "left").unionByName(
        unmatched, allowMissingColumns=True
    )
