"""Instants, UTC dates and epoch-aligned windows.

Everything goes through microseconds since 1970, so no result depends on the time zone of the
session, the JVM or Python.
"""

import re
from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from tidemark.functions.frames import quote_identifier

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A UTC date. None is the date of rows that have no time.
Day = date | None

_UNITS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY, "week": 7 * DAY}
_TERM = rf"\s*([0-9]+)\s*({'|'.join(_UNITS)})s?"


def parse_interval(text: str) -> timedelta:
    """Read a fixed length of time such as ``'5 minutes'`` or ``'1 hour 30 minutes'``."""
    words = text.strip().lower()
    if not re.fullmatch(f"(?:{_TERM})+", words):
        raise ValueError(
            f"{text!r} is not a length of time in {', '.join(unit + 's' for unit in _UNITS)}"
        )
    return sum(
        (int(count) * _UNITS[unit] for count, unit in re.findall(_TERM, words)),
        timedelta(),
    )


def to_micros(moment: datetime) -> int:
    """Microseconds since 1970. A time without a zone is taken as UTC."""
    return (
        (moment if moment.tzinfo else moment.replace(tzinfo=UTC)) - EPOCH
    ) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def floor_time(moment: datetime, interval: timedelta) -> datetime:
    """The start of the window that holds ``moment``."""
    micros = to_micros(moment)
    return from_micros(micros - micros % (interval // MICROSECOND))


def get_max_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """The largest value of a timestamp column, or None if it has no value."""
    latest = convert_ntz_to_utc(rows.agg(F.max(column).alias("latest")))
    (micros,) = latest.select(F.unix_micros("latest")).first()
    return None if micros is None else from_micros(micros)


def timestamp_literal(moment: datetime | None) -> Column:
    """A timestamp literal."""
    return (
        F.timestamp_micros(F.lit(to_micros(moment)))
        if moment
        else F.lit(None).cast("timestamp")
    )


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """The largest multiple of ``step`` that is not above ``number``."""
    return number - F.pmod(number, F.lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Integer division that rounds down, also below zero."""
    return F.call_function("div", floor_to_multiple(number, divisor), F.lit(divisor))


def window_index(moment: Column | str, interval: timedelta) -> Column:
    """How many whole windows lie between 1970 and ``moment``."""
    return floor_div(F.unix_micros(moment), interval // MICROSECOND)


def window_start(moment: Column | str, interval: timedelta) -> Column:
    """The start of the half-open window that holds ``moment``."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(moment), interval // MICROSECOND)
    )


def shift_timestamp(moment: Column | str, by: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(moment) + by // MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(moment: Column | str) -> Column:
    """An instant's date in UTC, which ``to_date`` gives only in a UTC session."""
    return F.date_from_unix_date(window_index(moment, DAY).cast("int"))


def row_utc_date(schema: StructType, time_column: str) -> Column:
    """A row's UTC date, whether its time column holds instants or dates."""
    return (
        F.col(time_column)
        if schema[time_column].dataType == DateType()
        else utc_date(time_column)
    )


def format_utc_timestamp(moment: Column | str) -> Column:
    """An instant written as UTC ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    clock = F.format_string(
        " %02d:%02d:%02d.%06d",
        F.pmod(window_index(moment, HOUR), 24),
        F.pmod(window_index(moment, MINUTE), 60),
        F.pmod(window_index(moment, SECOND), 60),
        F.pmod(F.unix_micros(moment), SECOND // MICROSECOND),
    )
    return F.concat(utc_date(moment).cast("string"), clock)


def convert_ntz_to_utc(rows: DataFrame) -> DataFrame:
    """Turn every timestamp column that has no zone into an instant, reading it as UTC."""
    zoneless = [
        field.name for field in rows.schema if field.dataType == TimestampNTZType()
    ]
    if not zoneless:
        return rows
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return rows.withColumns(
        {
            name: F.timestamp_seconds((rows[name] - epoch).cast("decimal(18,6)"))
            for name in zoneless
        }
    )


def find_consecutive_date_ranges(days: Collection[Day]) -> list[tuple[date, date]]:
    """The first and last date of each run of consecutive dates. The null date is left out."""
    dates = sorted(set(filter(None, days)))
    runs = (
        [day for _, day in run]
        for _, run in groupby(enumerate(dates), lambda at: at[1].toordinal() - at[0])
    )
    return [(run[0], run[-1]) for run in runs]


def days_to_spans(days: Collection[Day]) -> list[str | None]:
    """Dates in short form: each unbroken run as ``first/last``, and the null date as None."""
    return [f"{first}/{last}" for first, last in find_consecutive_date_ranges(days)] + [
        None
    ] * (None in days)


def spans_to_days(spans: Collection[str | None]) -> frozenset[Day]:
    """The inverse of :func:`days_to_spans`."""
    days: set[Day] = {None} if None in spans else set()
    for span in filter(None, spans):
        first, last = (date.fromisoformat(end).toordinal() for end in span.split("/"))
        days.update(map(date.fromordinal, range(first, last + 1)))
    return frozenset(days)


def build_date_predicate(
    column: str, days: Collection[Day], holds_instants: bool = False
) -> str:
    """An SQL condition that a column falls on one of ``days``.

    Each unbroken run is stated on the bare column, so that folders, files and databases can skip the dates between.
    """

    def constant(day: date, clock: time) -> str:
        return (
            f"timestamp_micros({to_micros(datetime.combine(day, clock))})"
            if holds_instants
            else f"DATE '{day}'"
        )

    spans = [
        f"{column} >= {constant(first, time.min)} AND {column} <= {constant(last, time.max)}"
        for first, last in find_consecutive_date_ranges(days)
    ]
    return f"({' OR '.join(spans + [f'{column} IS NULL'] * (None in days)) or 'FALSE'})"


def filter_by_dates(
    rows: DataFrame, time_column: str, days: Collection[Day]
) -> DataFrame:
    """The rows whose time falls on one of ``days``."""
    return rows.filter(
        build_date_predicate(
            quote_identifier(time_column),
            days,
            rows.schema[time_column].dataType != DateType(),
        )
    )
