"""Shared job context that provides the input tables and the target lake."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ranges import filter_by_range, to_position
from tidemark.functions.sql import to_sql_literal
from tidemark.functions.times import EPOCH, MINUTE, floor_time, get_max_timestamp
from tidemark.lake import Lake, LakeTable, Link
from tidemark.schemas import INPUT_SCHEMAS, TXN_COLUMNS
from tidemark.session import create_scratch_folder
from tidemark.sources import ParquetSource
from tidemark.storage import unique_name
from tidemark.sync import Sync, Syncs, TimeWindows

TXN_SYNC = "shop_txns_to_lake"

# Names of the operational table (for jobs that keep their own copy) and the lake tables.
STORE_TXN_TABLE = "shop.transactions"
TXN_TABLE = "shop.txns"
CUSTOMER_TABLE = "shop.customers"


class Workspace:
    """Access to the input tables in ``input_dir``, stored as ``<name>.parquet``, and the lake at ``lake_dir``.

    If ``lake_dir`` is omitted, a temporary lake is created in the shared folder and deleted when the
    application exits. Input tables are never modified.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, lake_dir: str | None = None
    ):
        self.spark = spark
        self._input_dir = str(input_dir).rstrip("/")
        self._lake_dir = lake_dir

    def source(self, name: str) -> ParquetSource:
        """Return the source for an input table, inferring the schema from its files if none is declared."""
        path = f"{self._input_dir}/{name}.parquet"
        schema = INPUT_SCHEMAS.get(name) or self.spark.read.parquet(path).schema
        return ParquetSource(path, schema.toDDL())

    def read(self, name: str) -> DataFrame:
        return self.source(name).read(self.spark)

    def source_txns(self, before: datetime | None = None) -> DataFrame:
        """Read the source's transaction columns, optionally filtered to ``txn_ts < before``."""
        return filter_by_range(
            self.read("shop_txns"), "txn_ts", None, to_position(before)
        ).select(*TXN_COLUMNS)

    def latest(self, name: str, column: str) -> datetime:
        """Return an input table's maximum timestamp, or the epoch as a placeholder if the table is empty."""
        return get_max_timestamp(self.read(name), column) or EPOCH

    @cached_property
    def now(self) -> datetime:
        """The source's latest commit time, used as the current time so that job results are reproducible."""
        return self.latest("shop_txns", "committed_at")

    @property
    def closed_until(self) -> datetime:
        """The end of the last minute that has fully elapsed."""
        return floor_time(self.now, MINUTE)

    def txn_sync_progress(self) -> DataFrame:
        """Return the progress record (at most one row) of the sync that populates ``lake_txns``."""
        return self.read("sync_progress").filter(F.col("sync_name") == TXN_SYNC)

    @cached_property
    def stored_mark(self) -> datetime | None:
        """The high-water mark up to which ``lake_txns`` should be complete, or None (unbounded) if not recorded."""
        return get_max_timestamp(self.txn_sync_progress(), "last_processed_time")

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self._lake_dir or create_scratch_folder(self.spark))

    def open_syncs(self) -> Syncs:
        """Open the lake's syncs. Each call uses only persisted state, as a new process would."""
        return Syncs(self.lake)

    def new_link(self, **options) -> Link:
        """Create a link to the lake with a name that is unique within the session."""
        return Link(self.spark, self.lake.location, unique_name("link"), **options)

    def new_database(self) -> str:
        """Create a catalog database and return its name. Its files are deleted when the application exits."""
        name = unique_name("scratch")
        self.spark.sql(
            f"CREATE DATABASE {name} LOCATION {to_sql_literal(create_scratch_folder(self.spark))}"
        )
        return name

    def copy_of_lake_txns(
        self, name: str = TXN_TABLE, key_column: str | None = None
    ) -> LakeTable:
        """Copy the ``lake_txns`` input to a writable lake table. Pass ``key_column`` if the job merges into it."""
        return self.lake.store(
            name, self.read("lake_txns"), "txn_ts", key_column=key_column
        )

    def open_lake_txns(self) -> LakeTable:
        """Open the transaction table from a previous merge job, or create it from ``lake_txns`` if missing."""
        table = self.lake.table(TXN_TABLE)
        return table if table.exists() else self.copy_of_lake_txns(key_column="txn_id")

    def store_customers(self) -> LakeTable:
        return self.lake.store(CUSTOMER_TABLE, self.read("shop_customers"))

    def txn_sync(self, **overrides) -> Sync:
        """Build the default transaction sync, which uses one-minute windows, with ``overrides`` applied."""
        defaults = {
            "name": TXN_SYNC,
            "source": self.source("shop_txns"),
            "target": TXN_TABLE,
            "cursor": TimeWindows("txn_ts", "1 minute"),
            "columns": TXN_COLUMNS,
        }
        return Sync(**(defaults | overrides))
