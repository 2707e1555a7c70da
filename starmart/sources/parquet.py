"""Batch and streaming reads of source warehouse tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.folder import Folder
from starmart.sources.schemas import (
    ColumnTypes,
    enforce_schema,
    to_ddl,
    get_declared_columns,
)


@dataclass(frozen=True)
class ParquetSource:
    """A directory with one Parquet file or subdirectory per source table.

    Reading a table that lacks a declared column raises `MissingColumnsError`; Spark would fill it with nulls.
    """

    spark: SparkSession
    folder: str
    file_name: str = "src_{table}.parquet"

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.file_name.format(table=table)}"

    def as_stored(self, table: str) -> DataFrame:
        """Read the table with its stored schema, including undeclared columns."""
        path = self.path(table)
        first_file = Folder(self.spark, path).first_file("[^_.]*")
        reader = (
            self.spark.read.schema(_read_cached_schema(self.spark, path, first_file))
            if first_file
            else self.spark.read
        )
        return reader.parquet(path)

    def read(self, table: str, extra_columns: ColumnTypes | None = None) -> DataFrame:
        """Read the table's declared columns, followed by any `extra_columns`."""
        return enforce_schema(
            self.as_stored(table), get_declared_columns(table, extra_columns), table
        )

    def stream(
        self,
        table: str,
        extra_columns: ColumnTypes | None = None,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Read the table as a file stream, falling back to the declared schema if no files exist yet."""
        columns = get_declared_columns(table, extra_columns)
        try:
            schema = self.as_stored(table).schema
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            schema = to_ddl(columns)
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source rejects a single-file path but accepts a glob that matches one file.
        return enforce_schema(
            reader.parquet(f"{self.folder}/{{{self.file_name.format(table=table)}}}"),
            columns,
            table,
        )


@lru_cache(maxsize=256)
def _read_cached_schema(spark: SparkSession, path: str, first_file: tuple) -> str:
    """Return the table's schema as DDL, cached because inferring it from the first file runs a Spark job.

    `first_file` is part of the cache key, so the schema is inferred again if that file changes.
    """
    return spark.read.parquet(path).schema.toDDL()
