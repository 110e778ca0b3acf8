"""Sources that Spark reads directly: Parquet directories, catalog tables and lake tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.ranges import filter_by_range
from tidemark.lake import Lake, Snapshot
from tidemark.sources.base import Source


@dataclass(frozen=True)
class ParquetSource(Source):
    """A Parquet file or directory. Pass ``schema`` as DDL to pin the columns and skip the schema inference job."""

    path: str
    schema: str | None = None

    @property
    def relation(self) -> str:
        return self.path

    def read(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(self.schema) if self.schema else spark.read).parquet(
            self.path
        )


@dataclass(frozen=True)
class CatalogSource(Source):
    """A table or view in Spark's catalog, of any format."""

    name: str

    @property
    def relation(self) -> str:
        return self.name

    def read(self, spark: SparkSession) -> DataFrame:
        # Refresh the catalog's cached file listing to pick up files added by other applications.
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


@dataclass(frozen=True)
class LakeSource(Source):
    """A table in the lake at ``location``, identified as ``schema.table``."""

    location: str
    table: str

    @property
    def relation(self) -> str:
        return self.table

    def read(self, spark: SparkSession) -> DataFrame:
        return self._snapshot(spark).read()

    def read_range(
        self, spark: SparkSession, column: str, lo: int | None, hi: int | None
    ) -> DataFrame:
        snapshot = self._snapshot(spark)
        if column == snapshot.layout.time_column:
            snapshot = snapshot.overlapping(lo, hi)
        return filter_by_range(snapshot.read(), column, lo, hi)

    def _snapshot(self, spark: SparkSession) -> Snapshot:
        return Lake(spark, self.location).table(self.table).snapshot()
