"""Validation of raw insert requests against the transaction table's required columns and types.

Parsing is strict: values are never trimmed, and any that do not exactly match the expected format are invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import skew_aware_join
from tidemark.lake import LakeTable, Step
from tidemark.schemas import AMOUNT_TYPE, TXN_COLUMNS
from tidemark.session import cached

REJECTED_REQUEST_SCHEMA = (
    "request_id bigint, request_rows bigint, bad_rows bigint, bad_column string"
)

# Accepted formats, anchored with \z because $ would allow a trailing newline.
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_UTC_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Maps each typed column to the raw request column it is parsed from.
_RAW_COLUMNS = {"amount_usd": "amount_text", "txn_ts": "ts_text"}


def validate_rows(requests: DataFrame) -> DataFrame:
    """Add the parsed ``amount_usd`` and ``txn_ts`` columns, plus ``bad_column``, which is null for valid rows.

    ``bad_column`` names the first invalid column, and ``bad_column_no`` holds its 1-based position.
    """
    parsed = requests.withColumns(
        {"amount_usd": _parse_amount(), "txn_ts": _parse_timestamp()}
    )
    invalid_position = F.coalesce(
        *(F.when(F.isnull(name), pos) for pos, name in enumerate(TXN_COLUMNS, start=1))
    )
    invalid_name = F.elt(
        "bad_column_no", *(F.lit(_RAW_COLUMNS.get(name, name)) for name in TXN_COLUMNS)
    )
    return parsed.withColumn("bad_column_no", invalid_position).withColumn(
        "bad_column", invalid_name
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return each request that has invalid rows, with the first invalid column across all of its rows."""
    return (
        validate_rows(requests)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("request_rows"),
            F.count("bad_column").alias("bad_rows"),
            F.min_by("bad_column", "bad_column_no").alias("bad_column"),
        )
        .filter(F.col("bad_rows") > 0)
    )


def append_requests(
    table: LakeTable, requests: DataFrame, rejections: LakeTable, step: Step
) -> None:
    """Append fully valid requests to ``table`` and record requests with any invalid row in ``rejections``.

    ``step`` identifies this load. Retrying with the same ``step`` after a failure does not duplicate rows.
    """
    with cached(rejected_requests(requests)) as rejected:
        rejections.append(rejected, step)
        table.append(
            validate_rows(
                skew_aware_join(requests, rejected, ["request_id"], "left_anti")
            ),
            step,
        )


def _parse_amount() -> Column:
    """Parse ``amount_text``, rounding half away from zero. Malformed or out-of-range values become null."""
    text = F.col("amount_text")
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE))


def _parse_timestamp() -> Column:
    """Parse ``ts_text`` as a UTC timestamp, resolving 'now' to ``received_at``. Invalid values become null."""
    text = F.col("ts_text")
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text == "now", F.col("received_at")).when(
        text.rlike(_UTC_TIME_PATTERN), parsed
    )
