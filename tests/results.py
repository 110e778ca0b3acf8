"""Helpers for comparing Spark results with DuckDB reference results computed from the same files."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.expected import expected_sql


def query_inputs(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def read_input_as_pandas(input_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into pandas without casting integer columns that contain nulls to float."""
    return pq.read_table(Path(input_dir) / f"{table_name}.parquet").to_pandas(
        integer_object_nulls=True
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, with timestamps as UTC datetimes regardless of the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect rows into a multiset, ignoring order but counting duplicates."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in collect_rows(result)
    )


def assert_job_matches_its_sql(
    spark: SparkSession, job: Callable, input_dir: str
) -> None:
    """Assert that the job and its reference SQL produce the same column names, types and rows."""
    actual = job(spark, input_dir).toArrow()
    expected = query_inputs(input_dir, expected_sql(job))
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    extra_rows = collect_multiset(actual) - collect_multiset(expected)
    missing_rows = collect_multiset(expected) - collect_multiset(actual)
    assert (extra_rows.most_common(3), missing_rows.most_common(3)) == ([], [])
