"""File-based lake catalog, with a directory per schema and a subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.errors import UnsafeOperationError
from tidemark.functions.frames import as_schema
from tidemark.lake.layout import KEYS_PER_RANGE, TableLayout
from tidemark.lake.table import LakeTable
from tidemark.storage import JsonRecord, Storage, is_plain_name, normalize_name


class Lake:
    """Catalog of the tables under ``location``, addressed as ``schema.table``.

    All data and metadata are stored under that location, so any session can open the lake from the path alone.
    """

    def __init__(self, spark: SparkSession, location: str):
        # Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time
        # ranges. The encoding cannot be set per write, so this is the only config the library does not restore.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        self.spark = spark
        self.storage = Storage(spark, location)
        self.location = self.storage.qualified(location)

    def table(self, name: str) -> LakeTable:
        """Return a handle to a table, whether or not it exists."""
        schema, separator, table = name.partition(".")
        if not separator:
            raise ValueError(f"{name!r} must have the form schema.table")
        schema = normalize_name(schema)
        table = normalize_name(table)
        return LakeTable(
            self.spark,
            self.storage,
            f"{schema}.{table}",
            f"{self.location}/{schema}/{table}",
        )

    def create_table(
        self,
        name: str,
        schema: StructType | str,
        time_column: str | None = None,
        *,
        key_column: str | None = None,
        keys_per_range: int = KEYS_PER_RANGE,
        rows: DataFrame | None = None,
        replace: bool = False,
    ) -> LakeTable:
        """Create a table, optionally populated from ``rows``. Columns declared ``NOT NULL`` are required.

        The table is partitioned by the date of ``time_column``. Set ``key_column`` if it will be a merge target.
        """
        table = self.table(name)
        if not replace and table.exists():
            raise UnsafeOperationError(f"table {table.name} exists already")
        layout = TableLayout(as_schema(schema), time_column, key_column, keys_per_range)
        self.create_schema(table.name.partition(".")[0])
        table.define(layout, rows)
        return table

    def open_table(
        self,
        name: str,
        schema: StructType | str,
        time_column: str | None = None,
        **options,
    ) -> LakeTable:
        """Return the named table, creating it with :meth:`create_table` if it does not exist."""
        table = self.table(name)
        return (
            table
            if table.exists()
            else self.create_table(name, schema, time_column, **options)
        )

    def create_shadow(
        self, name: str, source: DataFrame, time_column: str | None = None, **options
    ) -> LakeTable:
        """Create an empty table with the schema of ``source``, making every column nullable."""
        return self.create_table(
            name, source.schema.toNullable(), time_column, **options
        )

    def store(
        self, name: str, rows: DataFrame, time_column: str | None = None, **options
    ) -> LakeTable:
        """Save ``rows`` as a table without constraints, replacing any existing table of that name."""
        return self.create_shadow(
            name, rows, time_column, rows=rows, replace=True, **options
        )

    def tables(self, schema: str | None = None) -> list[LakeTable]:
        """Discover the tables in one schema, or in all schemas, by listing the lake's directories."""
        candidates = (
            self.table(f"{schema_name}.{table_name}")
            for schema_name in ([normalize_name(schema)] if schema else self.schemas())
            for table_name in self._named_folders(f"{self.location}/{schema_name}")
        )
        return [table for table in candidates if table.exists()]

    def schemas(self) -> list[str]:
        return [
            name for name in self._named_folders(self.location) if self.has_schema(name)
        ]

    def has_schema(self, name: str) -> bool:
        return self._schema_record(name).read().get("exists", False)

    def create_schema(self, name: str) -> None:
        """Create a schema if it does not exist."""
        self._set_schema_exists(name, True)

    def drop_schema(self, name: str, *, cascade: bool = False) -> None:
        """Drop a schema if it exists. Dropping a non-empty schema requires ``cascade``."""
        tables = self.tables(name)
        if tables and not cascade:
            raise UnsafeOperationError(
                f"schema {name} still holds {', '.join(table.name for table in tables)}"
            )
        for table in tables:
            table.drop()
        self._set_schema_exists(name, False)

    def _set_schema_exists(self, name: str, exists: bool) -> None:
        if self.has_schema(name) != exists:
            self._schema_record(name).write({"exists": exists})

    def _schema_record(self, name: str) -> JsonRecord:
        return JsonRecord(
            self.storage, f"{self.location}/{normalize_name(name)}/_schema.json"
        )

    def _named_folders(self, path: str) -> list[str]:
        return list(filter(is_plain_name, self.storage.folders(path)))
