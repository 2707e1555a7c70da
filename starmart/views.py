"""Warehouse table access for reports, either derived from the source tables or materialized by a refresh."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.channels import CHANNELS
from starmart.operators import clean, extract, star
from starmart.session import map_concurrently
from starmart.sources.layer import ParquetLayer
from starmart.sources.parquet import ParquetSource
from starmart.sources.schemas import INGESTION_COLUMNS, Source


class Views(ABC):
    """Interface for reading tables from the raw, trusted and refined layers."""

    spark: SparkSession

    @abstractmethod
    def raw(self, table_name: str) -> DataFrame:
        """Return an extracted table by its name in the raw layer."""

    @abstractmethod
    def trusted(self, table_name: str) -> DataFrame:
        """Return a cleaned dimension by its name in the trusted layer."""

    @abstractmethod
    def dimension(self, table_name: str) -> DataFrame:
        """Return a star schema dimension by its published name."""

    @property
    @abstractmethod
    def sales(self) -> DataFrame:
        """The sales fact table of the star schema."""

    @cached_property
    def raw_lines(self) -> DataFrame:
        """The order lines of both channels before cleaning."""
        return clean.union_channels(
            *map_concurrently(
                self.spark, self.raw, [channel.raw_table for channel in CHANNELS]
            )
        )

    @cached_property
    def products(self) -> DataFrame:
        return self.dimension("dim_produto")

    @cached_property
    def customers(self) -> DataFrame:
        return self.dimension("dim_cliente")

    @cached_property
    def resellers(self) -> DataFrame:
        return self.dimension("dim_revendedor")

    @cached_property
    def territories(self) -> DataFrame:
        return self.dimension("dim_territorio")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.dimension("dim_tempo")


class SourceViews(Views):
    """Warehouse tables derived lazily from the source, without being materialized.

    Reports on these views need no refresh and read only the source columns they use. Unlike in the
    published tables, date columns keep their date type and the fact table has no `VendaKey`.
    """

    def __init__(self, source: Source):
        self.spark, self.source = source.spark, source

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> SourceViews:
        """Create views over a directory of Parquet source tables."""
        return cls(ParquetSource(spark, source_dir))

    def raw(self, table_name: str) -> DataFrame:
        return extract.EXTRACTS[table_name](self.source)

    def trusted(self, table_name: str) -> DataFrame:
        return clean.DIMENSION_CLEANERS[table_name](self.raw(table_name))

    def dimension(self, table_name: str) -> DataFrame:
        spec = star.DIMENSIONS[table_name]
        return spec.build(self.trusted(spec.trusted_table))

    @cached_property
    def sales(self) -> DataFrame:
        return star.build_sales_fact(clean.clean_lines(self.raw_lines))

    @cached_property
    def deliveries(self) -> DataFrame:
        """`raw_lines` with revision numbers and arrival times, neither of which is persisted by a refresh."""
        return clean.union_channels(
            *(
                self.source.read(channel.source_table, INGESTION_COLUMNS)
                for channel in CHANNELS
            )
        )


class StoredViews(Views):
    """Warehouse tables materialized under `root` by a refresh. Filtering by year prunes fact table partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = ParquetLayer(spark, root)

    def exist(self) -> bool:
        return self._files.holds(f"refined/{star.FACT_TABLE}")

    def raw(self, table_name: str) -> DataFrame:
        return self._files.read(f"raw/{table_name}")

    def trusted(self, table_name: str) -> DataFrame:
        return self._files.read(f"trusted/{table_name}")

    def dimension(self, table_name: str) -> DataFrame:
        return self._files.read(f"refined/{table_name}")

    @cached_property
    def sales(self) -> DataFrame:
        return star.restore_fact_schema(self._files.read(f"refined/{star.FACT_TABLE}"))


def get_views(spark: SparkSession, path: str) -> Views:
    """Return the materialized tables if `path` is a refreshed warehouse, otherwise views over its source tables."""
    stored_views = StoredViews(spark, path)
    return stored_views if stored_views.exist() else SourceViews.of(spark, path)
