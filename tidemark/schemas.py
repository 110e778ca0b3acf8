"""Schemas for the shop's tables, its change feeds and the sync control tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_NUMBER = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_DATE = DateType()
AMOUNT_TYPE = DecimalType(10, 2)
POSTED = "POSTED"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSACTION_SCHEMA = _build_schema(
    txn_id=_NUMBER,
    customer_id=_NUMBER,
    merchant=_TEXT,
    category=_TEXT,
    amount_usd=AMOUNT_TYPE,
    currency=_TEXT,
    country=_TEXT,
    txn_ts=_TIME,
    status=_TEXT,
)
TXN_COLUMNS = tuple(TRANSACTION_SCHEMA.names)

# All columns are NOT NULL in the operational table but nullable in its lake copies.
NON_NULL_TRANSACTION_SCHEMA = StructType(
    [StructField(field.name, field.dataType, False) for field in TRANSACTION_SCHEMA]
)

CUSTOMER_SCHEMA = _build_schema(
    customer_id=_NUMBER, name=_TEXT, email=_TEXT, signup_date=_DATE, country=_TEXT
)

# Transaction columns plus the begin and commit timestamps of the write.
RECORDED_TRANSACTION_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, *_build_schema(began_at=_TIME, committed_at=_TIME)]
)

ROW_VERSION_SCHEMA = StructType(
    [
        *_build_schema(version_seq=_NUMBER),
        *TRANSACTION_SCHEMA,
        *_build_schema(updated_at=_TIME),
    ]
)

ROW_CHANGE_SCHEMA = StructType(
    [
        *_build_schema(change_seq=_NUMBER, op=_TEXT),
        *TRANSACTION_SCHEMA,
        *_build_schema(changed_at=_TIME, published_at=_TIME),
    ]
)

# An unvalidated insert request row, with the amount and timestamp as raw strings.
INSERT_REQUEST_SCHEMA = _build_schema(
    request_id=_NUMBER,
    txn_id=_NUMBER,
    customer_id=_NUMBER,
    merchant=_TEXT,
    category=_TEXT,
    amount_text=_TEXT,
    currency=_TEXT,
    country=_TEXT,
    ts_text=_TEXT,
    status=_TEXT,
    received_at=_TIME,
)

SYNC_REGISTRY_SCHEMA = _build_schema(
    sync_name=_TEXT, source_relation=_TEXT, sync_kind=_TEXT
)
SYNC_PROGRESS_SCHEMA = _build_schema(
    sync_name=_TEXT, interval_seconds=_NUMBER, last_processed_time=_TIME
)
SYNC_RUN_SCHEMA = _build_schema(
    run_id=_NUMBER,
    sync_name=_TEXT,
    command=_TEXT,
    status=_TEXT,
    range_lo=_TIME,
    range_hi=_TIME,
    rows_written=_NUMBER,
    started_at=_TIME,
    ended_at=_TIME,
    message=_TEXT,
)
RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"

# Tables that the built-in jobs expect in their input directory, each stored as <name>.parquet.
INPUT_SCHEMAS = {
    "shop_txns": RECORDED_TRANSACTION_SCHEMA,
    "shop_customers": CUSTOMER_SCHEMA,
    "lake_txns": TRANSACTION_SCHEMA,
    "txn_versions": ROW_VERSION_SCHEMA,
    "txn_changes": ROW_CHANGE_SCHEMA,
    "txn_inbox": INSERT_REQUEST_SCHEMA,
    "sync_registry": SYNC_REGISTRY_SCHEMA,
    "sync_progress": SYNC_PROGRESS_SCHEMA,
    "sync_runs": SYNC_RUN_SCHEMA,
}
