"""Half-open ranges over a timestamp, date or integer column.

Range bounds are encoded as integer *positions*: microseconds since the Unix epoch (UTC)
for timestamps and dates, and the value itself for integers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.times import (
    DAY,
    MICROSECOND,
    from_micros,
    to_micros,
    convert_ntz_to_utc,
)


def to_position(value: datetime | int | None) -> int | None:
    return to_micros(value) if isinstance(value, datetime) else value


def position_to_literal(position: int, data_type: DataType) -> Column:
    """Return a literal for the smallest value of ``data_type`` at or after ``position``."""
    match data_type:
        case TimestampType():
            return F.timestamp_micros(F.lit(position))
        case TimestampNTZType():
            return F.lit(from_micros(position).replace(tzinfo=None).isoformat()).cast(
                data_type
            )
        case DateType():
            return F.date_from_unix_date(F.lit(-(-position // (DAY // MICROSECOND))))
        case IntegralType():
            return F.expr(str(position))
    raise ValueError(
        f"a range needs a time, date or integer column, not {data_type.simpleString()}"
    )


def column_to_position(df: DataFrame, column: str) -> Column:
    """Convert a timestamp (not ``timestamp_ntz``), date or integer column to positions."""
    match data_type := df.schema[column].dataType:
        case TimestampType():
            return F.unix_micros(column)
        case DateType():
            return F.unix_date(column).cast("long") * (DAY // MICROSECOND)
        case IntegralType():
            return F.col(column).cast("long")
    raise ValueError(
        f"a range needs a time, date or integer column, not {data_type.simpleString()}"
    )


def filter_by_range(
    df: DataFrame, column: str, lo: int | None, hi: int | None
) -> DataFrame:
    """Return rows where ``lo <= column < hi``. A bound of None leaves that side unbounded.

    The column is compared directly with literals of its own type to allow predicate pushdown.
    """
    data_type = df.schema[column].dataType
    if lo is not None:
        df = df.filter(F.col(column) >= position_to_literal(lo, data_type))
    if hi is not None:
        df = df.filter(F.col(column) < position_to_literal(hi, data_type))
    return df


def extent(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Return the positions of a column's minimum and maximum, or None if it has no non-null values."""
    bounds_df = convert_ntz_to_utc(
        df.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    )
    min_pos, max_pos = bounds_df.select(
        column_to_position(bounds_df, "first"), column_to_position(bounds_df, "last")
    ).first()
    return None if min_pos is None else (min_pos, max_pos)
