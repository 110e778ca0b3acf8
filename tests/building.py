"""Helpers for building test rows and DataFrames."""

from collections.abc import Sequence
from datetime import UTC, datetime, time
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark import ParquetSource
from tidemark.functions.frames import as_schema
from tidemark.schemas import TXN_COLUMNS

READING_SCHEMA = "id bigint, ts timestamp"


def utc_time(time_of_day: str = "12:00", day: int = 10, month: int = 3) -> datetime:
    """Return a UTC datetime in 2025."""
    return datetime.combine(
        datetime(2025, month, day), time.fromisoformat(time_of_day), UTC
    )


def make_arrow_table(rows: Sequence[Sequence], schema: StructType | str) -> pa.Table:
    schema = as_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    rows: Sequence[Sequence], schema: StructType | str = READING_SCHEMA
) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, schema), as_schema(schema)
    )


def txn(txn_id: int | None = 1, usd: str | None = "1.00", **overrides) -> tuple:
    """Build a posted transaction row, applying ``overrides`` to the default column values."""
    defaults = (
        txn_id,
        1,
        "shop",
        "food",
        usd and Decimal(usd),
        "USD",
        "here",
        utc_time(),
        "POSTED",
    )
    return tuple((dict(zip(TXN_COLUMNS, defaults, strict=True)) | overrides).values())


def ids(rows: DataFrame) -> list[int]:
    """Return the sorted values of the first column."""
    return sorted(row[0] for row in rows.select(rows.columns[0]).collect())


class ParquetLandingFolder:
    """Simulates a landing directory that an external application appends Parquet files to."""

    def __init__(self, directory: Path, schema: StructType | str = READING_SCHEMA):
        directory.mkdir()
        self.path = str(directory)
        self.schema = as_schema(schema)
        self.source = ParquetSource(self.path, self.schema.toDDL())

    def add(self, *rows: Sequence) -> None:
        staging_path = Path(self.path) / "_draft"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))
