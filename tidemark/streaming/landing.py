"""Incremental ingestion into a lake table from an externally populated landing directory."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.frames import as_schema
from tidemark.lake import Lake, LakeTable
from tidemark.storage import JsonRecord
from tidemark.streaming.runner import Schedule, read_file_stream, stream_folder
from tidemark.streaming.tables import append_stream


def ingest_folder(
    lake: Lake,
    landing_dir: str,
    table_name: str,
    schema: StructType | str,
    time_column: str | None = None,
    *,
    every: str | None = None,
    call_column: str | None = None,
) -> LakeTable:
    """Append the rows of each new Parquet file in ``landing_dir`` exactly once, and return the table.

    Files are read in place and never modified. The table is created on the first call, and the checkpoint is stored
    with it so that any later process can resume. Returns once all available files are processed, or runs until stopped
    if ``every`` is set (e.g. ``'1 minute'``). ``call_column`` adds the number of the call that appended each row.
    """
    schema = as_schema(schema)
    table_schema = (
        StructType([*schema]).add(call_column, "integer") if call_column else schema
    )
    table = lake.open_table(table_name, table_schema, time_column)
    df = read_file_stream(lake.spark, landing_dir, schema)
    if call_column:
        with JsonRecord(
            lake.storage, f"{stream_folder(table)}/calls.json"
        ).changing() as counter:
            counter["calls"] = counter.get("calls", 0) + 1
        df = df.withColumn(call_column, F.lit(counter["calls"]))
    append_stream(
        df, table, Schedule.kept_with(table, landing_dir, every)
    ).awaitTermination()
    return table
