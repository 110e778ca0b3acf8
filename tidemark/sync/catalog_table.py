"""Spark catalog tables as sync targets, for consumers that do not use this library."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import UnsafeOperationError
from tidemark.functions.frames import conform_to_schema, quote_identifier
from tidemark.functions.sql import to_sql_literal
from tidemark.lake import Step
from tidemark.lake.layout import NULL_PARTITION, DAY_COLUMN, TableLayout
from tidemark.settings import Setting
from tidemark.storage import JsonRecord, Storage, unique_name

_ID_PROPERTY = "tidemark.table_id"
_TIME_PROPERTY = "tidemark.time_column"


@dataclass(frozen=True)
class InCatalog(Setting):
    """An append-only sync target: the Parquet table ``name`` in Spark's catalog. New tables are partitioned by date."""

    name: str

    def __str__(self) -> str:
        return self.name


@dataclass(frozen=True)
class StagedFolder:
    path: str
    row_count: int


class CatalogTable:
    """Appends each step to a catalog table exactly once, without ever deleting from it.

    A run stages its files next to the table location, writes a commit marker, and then moves the files into the table.
    A retry that finds the marker skips the write and moves the remaining files, so the table never contains duplicate
    or uncommitted rows. As with any insert into such a table, the move is not atomic: readers may see a partial run.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def table_id(self) -> str:
        """Return a unique ID that changes if the table is recreated. It is stored as a table property on first use."""
        if not (table_id := self._property(_ID_PROPERTY)):
            table_id = unique_name("table")
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_ID_PROPERTY}' = '{table_id}')"
            )
        return table_id

    def schema(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(DAY_COLUMN)

    def define(self, layout: TableLayout) -> None:
        partition_ddl = f"PARTITIONED BY ({DAY_COLUMN} date) TBLPROPERTIES ('{_TIME_PROPERTY}' = {to_sql_literal(layout.time_column)})"
        columns = layout.schema.toDDL()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet {partition_ddl if layout.time_column else ''}"
        )

    def stage(self, df: DataFrame) -> StagedFolder:
        storage, staging_root = self._staging()
        folder = storage.make_temporary_folder(staging_root)
        if time_column := self._property(_TIME_PROPERTY):
            return StagedFolder(
                folder, TableLayout(self.schema(), time_column).write(df, folder)[0]
            )
        partition_columns = self._description().get("partition_columns", [])
        observation = Observation()
        output_df = conform_to_schema(df, self.schema()).hint(
            "rebalance", *partition_columns
        )
        output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            folder, "append", partition_columns
        )
        return StagedFolder(folder, observation.get["rows"])

    def commit(self, staged: StagedFolder, step: Step) -> None:
        """Write the step's commit marker and move its files into the table, unless an earlier attempt committed it."""
        storage = self._staging()[0]
        marker = self._note(step)
        if staged.row_count and marker.read().get("step", -1) < step.number:
            partitions = list(_iter_partitions(storage, staged.path))
            with storage.kept_if_interrupted(staged.path):
                marker.write(
                    {"step": step.number, "partitions": partitions, **vars(staged)}
                )
                self.rows_written_by(step)

    def rows_written_by(self, step: Step) -> int | None:
        """Finish moving the step's files and return its row count. Return None if it is not its writer's latest."""
        if (marker := self._note(step).read()).get("step") != step.number:
            return None
        self._staging()[0].move_contents(
            marker["path"], self._description()["location"]
        )
        if clauses := [
            f"PARTITION ({', '.join(spec)})" for spec in marker["partitions"] if spec
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        self.spark.catalog.refreshTable(self.name)
        return marker["row_count"]

    def _note(self, step: Step) -> JsonRecord:
        storage, staging_root = self._staging()
        return JsonRecord(storage, f"{staging_root}/{step.writer}.json")

    def _staging(self) -> tuple[Storage, str]:
        folder = f"{self._description()['location'].rpartition('/')[0]}/_staged_runs"
        return Storage(self.spark, folder), folder

    def _property(self, name: str) -> str | None:
        return self._description().get("table_properties", {}).get(name)

    def _description(self) -> dict:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        if (
            metadata.get("provider", "").lower() != "parquet"
            or "num_buckets" in metadata
        ):
            raise UnsafeOperationError(
                f"{self.name} is not a Parquet table without buckets"
            )
        return metadata


def _iter_partitions(
    storage: Storage, folder: str, *spec: str
) -> Iterator[tuple[str, ...]]:
    """Yield the partition spec of each leaf folder as a tuple of ``column = value`` terms."""
    if not (subfolders := storage.folders(folder)):
        yield spec
    for name in subfolders:
        column, value = map(unquote, name.split("="))
        term = f"{quote_identifier(column)} = {to_sql_literal(None if value == NULL_PARTITION else value)}"
        yield from _iter_partitions(storage, f"{folder}/{name}", *spec, term)
