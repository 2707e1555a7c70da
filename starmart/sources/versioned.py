"""A versioned Parquet table with atomic commits for incremental jobs."""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from posixpath import dirname
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.sources.folder import Folder
from starmart.sources.layer import MissingTableError, write_with_metrics
from starmart.sources.schemas import ColumnTypes, to_ddl
from starmart.sources.scratch import checkpointed

log = logging.getLogger(__name__)

# Number of similarly sized folders that `append_compacting` compacts into one.
FAN_IN = 16
# A folder that would exceed this many superseded files is fully rewritten, to keep commit files small.
MAX_SUPERSEDED_FILES = 256

# Commit files are named by version and load ID. The version is zero-padded to this width so names sort in order.
_VERSION_DIGITS = 10
_PARTITION_COLUMN = "table_partition"
# A row's file path relative to `data/`: <write ID>/<partition>/<file name>.
_RELATIVE_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -3)"


@dataclass(frozen=True)
class Commit:
    """A committed load and the resulting table snapshot: all files in `folders` except those in `superseded`."""

    load: str
    inserted: int
    updated: int
    rows: int
    schema: str
    folders: list[str]
    superseded: list[str] = field(default_factory=list)


class VersionedTable:
    """A table with partition folders under `data/` and a commit log under `commits/` that lists the active folders.

    A load writes its data before its commit file, so a failed load is invisible to readers and safe
    to retry. Each load has an ID, and `has_load` checks whether it has been committed. Concurrent writers
    are not supported. Nothing is ever deleted; `obsolete_folders` lists the folders that can be removed.

    `keys` are the null-safe join keys for `match` and `upsert`. `partition_by` is a low-cardinality SQL
    expression, such as the arrival month. Only files that contain a changed row are rewritten, so
    choose an expression that co-locates rows that are likely to change together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.partition_by = partition_by
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads, oldest first."""
        return [
            unquote(name.partition("_")[2].removesuffix(".json"))
            for name in self._commits.names()
        ]

    def has_load(self, load_id: str) -> bool:
        return (
            self._commits.last(
                f"{'?' * _VERSION_DIGITS}_{quote(load_id, safe='')}.json"
            )
            is not None
        )

    def latest(self) -> Commit | None:
        file_name = self._commits.last("*.json")
        return (
            Commit(**json.loads(self._commits.read_text(file_name)))
            if file_name
            else None
        )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Later loads do not affect the returned DataFrame."""
        latest = self.latest()
        if latest is None:
            raise MissingTableError(f"No load has completed under {self._commits.path}")
        return self._scan(latest, latest.folders).drop("_file")

    def obsolete_folders(self) -> list[str]:
        """List the folders that were replaced or never committed. Do not call this while a load is running."""
        latest = self.latest()
        active_folders = set(latest.folders if latest else ())
        all_folders = (
            folder
            for write_id in self._data.names()
            for folder in self._folders_of(write_id)
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def append(self, df: DataFrame, load_id: str) -> Commit:
        """Append `df` as a new load."""
        return self._store(load_id, self._partitioned(df))

    def append_compacting(
        self,
        df: DataFrame,
        load_id: str,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Commit:
        """Append to an unpartitioned table, compacting periodically so small loads do not accumulate folders.

        Every `FAN_IN`-th load is merged with the folders written since the last compaction and passed through
        `compact`. Compaction is tiered: every `FAN_IN`-th compaction also merges the earlier compacted folders,
        and so on, so each row is rewritten a logarithmic number of times.
        """
        version, num_folders = self._next_number(), 0
        while version % FAN_IN == 0:
            version = version // FAN_IN
            num_folders = num_folders + FAN_IN - 1
        if not num_folders:
            return self.append(df, load_id)
        latest = self.latest()
        recent_df = self._scan(latest, latest.folders[-num_folders:]).drop("_file")
        compacted_df = self._partitioned(compact(df.unionByName(recent_df)))
        return self._store(
            load_id, compacted_df, latest.folders[-num_folders:], recent_df.count()
        )

    def match(self, changes_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Add a `stored` struct with `columns` from the matching table row, or null if there is no match.

        `changes_df` must be unique by key. The table is first semi-joined with just its keys, and only the
        matching rows are joined back. This reads `changes_df` twice, so checkpoint it first.
        """
        latest = self.latest()
        if latest is None:
            dtypes = dict(changes_df.dtypes)
            fields = to_ddl(
                {**{name: dtypes[name] for name in columns}, "_file": "string"}
            )
            return changes_df.selectExpr(
                "*", f"CAST(NULL AS struct<{fields}>) AS stored"
            )
        matched_df = self._join(
            self._scan(latest, latest.folders),
            changes_df.select(*self.keys),
            "left_semi",
        )
        matched_df = checkpointed(
            matched_df.select(*self.keys, F.struct(*columns, "_file").alias("stored"))
        )
        return self._join(changes_df, matched_df, "left").select(
            *changes_df.columns, "stored"
        )

    def upsert(self, changes_df: DataFrame, load_id: str) -> Commit:
        """Insert rows with new keys and replace rows with existing keys, as a new load.

        `changes_df` must be unique by key. It may be the output of `match`, filtered or merged with the stored values.
        """
        latest = self.latest()
        if latest is None:
            return self.append(changes_df.drop("stored"), load_id)
        if "stored" not in changes_df.columns:
            changes_df = self.match(checkpointed(changes_df))
        outdated_df = checkpointed(
            changes_df.filter("stored IS NOT NULL").select(*self.keys, "stored._file")
        )
        updates_by_file = dict(outdated_df.groupBy("_file").count().collect())
        output_df = self._partitioned(changes_df.drop("stored"))
        replaced_paths = self._to_rewrite(latest, list(updates_by_file))
        if replaced_paths:
            affected_df = self._scan(latest, sorted(set(map(dirname, updates_by_file))))
            rewrite_df = affected_df.filter(
                _is_in_paths("_file", replaced_paths)
                | _is_in_paths("substring_index(_file, '/', 2)", replaced_paths)
            )
            unchanged_df = self._join(
                rewrite_df.drop("_file"), outdated_df.select(*self.keys), "left_anti"
            )
            output_df = output_df.unionByName(
                self._partitioned(unchanged_df, is_change=False)
            )
        return self._store(
            load_id, output_df, replaced_paths, sum(updates_by_file.values())
        )

    def record(self, commit: Commit) -> None:
        """Write the commit file. This is the single step that makes a load visible to readers."""
        file_name = f"{self._next_number():0{_VERSION_DIGITS}d}_{quote(commit.load, safe='')}.json"
        self._commits.create_text(file_name, json.dumps(asdict(commit)))

    def _next_number(self) -> int:
        return int((self._commits.last("*.json") or "0")[:_VERSION_DIGITS]) + 1

    def _partitioned(self, df: DataFrame, is_change: bool = True) -> DataFrame:
        """Add the change flag and partition column that `_store` expects.

        In a partitioned table, changed rows are rebalanced into well-sized files. Existing rows are already co-located.
        """
        df = df.withColumns(
            {
                "_is_change": F.lit(is_change),
                _PARTITION_COLUMN: F.expr(self.partition_by or "0"),
            }
        )
        return (
            df.hint("rebalance", _PARTITION_COLUMN)
            if self.partition_by and is_change
            else df
        )

    def _store(
        self,
        load_id: str,
        df: DataFrame,
        replaced_paths: Sequence[str] = (),
        num_updated: int = 0,
    ) -> Commit:
        """Write `df` and commit it in place of the folders and files in `replaced_paths`."""
        if self.has_load(load_id):
            raise ValueError(f"The load {load_id!r} is already in the table")
        schema = to_ddl(dict(df.drop("_is_change", _PARTITION_COLUMN).dtypes))
        previous = self.latest() or Commit(
            load_id, inserted=0, updated=0, rows=0, schema=schema, folders=[]
        )
        if previous.schema != schema:
            raise ValueError(
                f"The load {load_id!r} has the columns {schema}, but the table has {previous.schema}"
            )
        write_id = uuid.uuid4().hex

        def write_parquet(observed_df: DataFrame) -> None:
            observed_df.drop("_is_change").write.parquet(
                f"{self._data.path}/{write_id}", partitionBy=_PARTITION_COLUMN
            )

        num_inserted = (
            write_with_metrics(
                df, load_id, write_parquet, {"changes": "count_if(_is_change)"}
            ).figures["changes"]
            - num_updated
        )
        folders = [
            folder for folder in previous.folders if folder not in replaced_paths
        ] + self._folders_of(write_id)
        superseded = [
            path
            for path in (*previous.superseded, *replaced_paths)
            if dirname(path) in folders
        ]
        commit = Commit(
            load_id,
            num_inserted,
            num_updated,
            previous.rows + num_inserted,
            schema,
            folders,
            superseded,
        )
        self.record(commit)
        log.info(
            "Load %s: %d rows inserted, %d updated, %d in all",
            load_id,
            num_inserted,
            num_updated,
            commit.rows,
        )
        return commit

    def _folders_of(self, write_id: str) -> list[str]:
        return [f"{write_id}/{partition}" for partition in self._data.names(write_id)]

    def _to_rewrite(self, latest: Commit, changed_files: Sequence[str]) -> list[str]:
        """Return the paths to rewrite: each changed file, or its folder if all or too many files would be superseded."""
        superseded_counts = Counter(map(dirname, [*latest.superseded, *changed_files]))
        folders = [
            folder
            for folder in set(map(dirname, changed_files))
            if superseded_counts[folder] > MAX_SUPERSEDED_FILES
            or superseded_counts[folder] == self._data.count(f"{folder}/part-*")
        ]
        return [
            *folders,
            *(file for file in changed_files if dirname(file) not in folders),
        ]

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        """Read a commit's active files in `folders`, adding a `_file` column. Superseded files are not opened."""
        df = self.spark.read.schema(commit.schema).parquet(
            *(f"{self._data.path}/{folder}" for folder in folders)
        )
        return df.selectExpr("*", f"{_RELATIVE_FILE_PATH_EXPR} AS _file").filter(
            ~_is_in_paths("_file", commit.superseded)
        )

    def _join(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        """Join on the keys using null-safe equality.

        The key hash comes first in the condition because Spark sorts fastest on a high-cardinality numeric prefix.
        """
        key_aliases = {key: f"_other_{key}" for key in self.keys}
        hash_condition = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
        join_condition = " AND ".join(
            [
                hash_condition,
                *(f"{key} <=> {alias}" for key, alias in key_aliases.items()),
            ]
        )
        return left_df.join(
            broadcast_if_small(right_df.withColumnsRenamed(key_aliases)),
            F.expr(join_condition),
            how,
        )


def _is_in_paths(path_expr: str, paths: Sequence[str]) -> Column:
    return F.expr(
        f"{path_expr} IN ({', '.join(map(repr, paths))})" if paths else "false"
    )


def add_stored_metrics(metric_types: ColumnTypes) -> dict[str, Column]:
    """Build columns that add each metric to its stored value, if any, and cast the sum to the given type.

    Apply them to the output of `VersionedTable.match`.
    """
    return {
        name: F.expr(f"CAST({name} + coalesce(stored.{name}, 0) AS {dtype})")
        for name, dtype in metric_types.items()
    }
