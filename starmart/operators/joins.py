"""Lookup joins that broadcast only small tables and salt hot keys to handle data skew."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import get_shuffle_partitions, map_concurrently

# Number of hash buckets used to detect hot keys. Bucketing bounds the number of counts each task emits.
KEY_BUCKETS = 16_384
# A bucket with at least this share of the rows is hot. At most 1 / HOT_BUCKET_SHARE buckets qualify.
HOT_BUCKET_SHARE = 0.002
# Hot buckets are salted so that each salt gets about 1 / SALTS_PER_TASK of an average task's rows.
SALTS_PER_TASK = 4


class Dimension(NamedTuple):
    """A lookup table and its join keys."""

    table: DataFrame
    keys: Sequence[str]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether its size is within the session's broadcast threshold.

    Spark greatly overestimates the size of join and aggregation results, and by the time adaptive
    query execution has runtime statistics, the large side has already been shuffled.
    """
    threshold = broadcast_limit(table.sparkSession)
    if threshold <= 0:
        return False
    size_exprs = [f"{16 * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    return (
        table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= threshold
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left-join a lookup table that has one or a few rows per join key. See `lookup_all`."""
    return lookup_all(df, [Dimension(table, keys)])


def lookup_all(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Left-join each dimension, using a broadcast join if its measured size allows and `salted_lookups` otherwise."""
    can_broadcast = map_concurrently(
        df.sparkSession, fits_broadcast, [dimension.table for dimension in dimensions]
    )
    df = salted_lookups(
        df,
        [dimension for dimension, fits in zip(dimensions, can_broadcast) if not fits],
    )
    for (table, keys), fits in zip(dimensions, can_broadcast):
        if fits:
            df = df.join(F.broadcast(table), list(keys), "left")
    return df


def salted_lookups(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Left-join each dimension with a shuffle join, salting hot keys (including null) to spread them across tasks.

    Only dimension rows in hot buckets are replicated, once per salt. The salt is derived from the
    partition ID: unlike a row hash, it can separate identical rows, and unlike a random number, it is
    stable across task retries.
    """
    if not dimensions:
        return df
    bucket_exprs = [
        F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)) for _, keys in dimensions
    ]
    dtypes = dict(df.dtypes)
    for (table, keys), num_salts in zip(dimensions, _salt_counts(df, bucket_exprs)):
        # Align the join key types because equal values of different types hash differently.
        table = table.withColumns({key: F.col(key).cast(dtypes[key]) for key in keys})
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        df = salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")
    return df


def _salt_counts(df: DataFrame, bucket_exprs: Sequence[Column]) -> list[Column]:
    """Return a per-row salt count column for each bucket expression, counting all buckets in a single pass."""
    counts = (
        df.select(F.posexplode(F.array(*bucket_exprs)).alias("way", "bucket"))
        .groupBy("way", "bucket")
        .count()
    )
    num_splits = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hot_buckets = (
        counts.selectExpr("*", "count / sum(count) OVER (PARTITION BY way) AS share")
        .filter(f"share >= {HOT_BUCKET_SHARE} AND share * {num_splits} > 1")
        .selectExpr("way", "bucket", f"ceil(share * {num_splits}) AS salts")
        .collect()
    )

    def build_salt_count(index: int, bucket: Column) -> Column:
        entries = ", ".join(
            f"{row.bucket}L, {row.salts}" for row in hot_buckets if row.way == index
        )
        return (
            F.coalesce(F.try_element_at(F.expr(f"map({entries})"), bucket), F.lit(1))
            if entries
            else F.lit(1)
        )

    return [
        build_salt_count(index, bucket) for index, bucket in enumerate(bucket_exprs)
    ]
