"""Physical layout and partitioning of a table's Parquet files.

    <table>/data/lake_batch=<name>/lake_write=<number>/lake_day=<date>[/lake_bucket=<number>]/part-*.parquet

Each write creates a new directory, partitioned by date and sorted by time, so time range queries scan few partitions
and pages. Mutable tables are also bucketed by key, so a merge reads and rewrites only the partitions that can
contain its keys. Data files are immutable.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    IntegralType,
    StructType,
    TimestampType,
)

from tidemark.functions.frames import conform_to_schema, quote_identifier
from tidemark.functions.times import DAY, EPOCH, Day, row_utc_date

# Partition columns, hidden from readers.
BATCH_COLUMN = "lake_batch"
WRITE_COLUMN = "lake_write"
DAY_COLUMN = "lake_day"
BUCKET_COLUMN = "lake_bucket"

# Spark's placeholder for a null partition value in a directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Integer keys are split into ranges that are assigned to buckets round-robin; other keys are hashed. This colocates
# adjacent IDs and caps the partitions per date at the bucket count, regardless of the key distribution.
KEYS_PER_RANGE = 1 << 22
KEY_BUCKETS = 256

# Represents a null date. No valid date has this epoch day.
_NULL_DAY_SENTINEL = 1 << 31

# Table partitions are hashed into this many shuffle partitions. This does not cap the task count: AQE coalesces small
# partitions and splits large ones. With 200 or fewer, every task would open one file per shuffle partition.
_PARTITIONS = 1024
_SKEW_SPLIT_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled",
)

# Maximum rows per file, unless the session sets its own limit. Spark assigns files to tasks by size in
# bytes, and duplicate rows compress so well that a single task could otherwise read billions of them.
ROWS_PER_FILE = 5_000_000

# Readers verify Parquet's page-level checksums, so local files do not need sidecar checksum files.
VERIFY_PAGE_CHECKSUM_OPTION = "parquet.page.verify-checksum.enabled"
_WRITE_OPTIONS = {
    "parquet.page.write-checksum.enabled": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class TablePartition(NamedTuple):
    """A partition, identified by date and key bucket. Tables without a key column use only bucket 0."""

    day: Day
    bucket: int


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and partitioning. Columns that are not nullable in ``schema`` are required."""

    schema: StructType
    time_column: str | None = None
    key_column: str | None = None
    keys_per_range: int = KEYS_PER_RANGE

    def __post_init__(self):
        if reserved := {name.lower() for name in self.schema.names}.intersection(
            (BATCH_COLUMN, WRITE_COLUMN, DAY_COLUMN, BUCKET_COLUMN)
        ):
            raise ValueError(f"column names {sorted(reserved)} are reserved")
        time_columns = [
            field.name
            for field in self.schema
            if field.dataType in (TimestampType(), DateType())
        ]
        if self.time_column not in (None, *time_columns):
            raise ValueError(
                f"{self.time_column} is not a timestamp or date column of the table"
            )
        if self.key_column not in (None, *self.schema.names) or self.keys_per_range < 1:
            raise ValueError(
                f"cannot cut the table into ranges of {self.keys_per_range} by {self.key_column}"
            )

    @property
    def stored_schema(self) -> StructType:
        """The table's data columns followed by its partition columns."""
        schema = (
            self.schema.toNullable()
            .add(BATCH_COLUMN, "string")
            .add(WRITE_COLUMN, "integer")
            .add(DAY_COLUMN, "date")
        )
        return schema.add(BUCKET_COLUMN, "integer") if self.key_column else schema

    @property
    def has_integer_key(self) -> bool:
        return self.key_column is not None and isinstance(
            self.schema[self.key_column].dataType, IntegralType
        )

    def bucket(self) -> Column:
        """Return the key bucket expression. Bucket -1 is reserved for null keys, which merges never touch."""
        if self.key_column is None:
            return F.lit(0)
        key = quote_identifier(self.key_column)
        bucket_input = (
            f"{key} div {self.keys_per_range}"
            if self.has_integer_key
            else f"xxhash64({key})"
        )
        return F.expr(
            f"if({key} IS NULL, -1, int(pmod({bucket_input}, {KEY_BUCKETS})))"
        )

    def write(self, df: DataFrame, path: str) -> tuple[int, frozenset[TablePartition]]:
        """Write ``df`` to an empty directory and return the row count and the partitions written."""
        day = (
            row_utc_date(self.schema, self.time_column)
            if self.time_column
            else F.lit(None).cast("date")
        )
        partition_columns = {DAY_COLUMN: day} | (
            {BUCKET_COLUMN: self.bucket()} if self.key_column else {}
        )
        rebalanced_df = self._rebalanced(
            conform_to_schema(df, self.schema).withColumns(partition_columns),
            list(partition_columns),
        )
        sorted_df = (
            rebalanced_df.sortWithinPartitions(*partition_columns, self.time_column)
            if self.time_column
            else rebalanced_df
        )
        rows_per_file = (
            int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
            or ROWS_PER_FILE
        )
        partition_id = _encode_partition(
            F.col(DAY_COLUMN), F.col(BUCKET_COLUMN) if self.key_column else F.lit(0)
        )
        observation = Observation()
        partition_ids = F.array_join(
            F.collect_set(partition_id).cast("array<string>"), ","
        )
        observed_df = sorted_df.observe(
            observation, F.count("*").alias("rows"), partition_ids.alias("cells")
        )
        writer = observed_df.write.options(
            maxRecordsPerFile=rows_per_file, **_WRITE_OPTIONS
        )
        writer.partitionBy(*partition_columns).parquet(path, mode="append")
        metrics = observation.get
        return metrics["rows"], frozenset(
            _decode_partition(int(encoded))
            for encoded in metrics["cells"].split(",")
            if encoded
        )

    def _rebalanced(self, df: DataFrame, partition_columns: list[str]) -> DataFrame:
        """Rebalance so that small partitions produce about one file each and large ones are split across tasks."""
        if self.time_column is None and self.key_column is None:
            return df.hint("rebalance")
        if all(
            df.sparkSession.conf.get(conf_key).lower() == "true"
            for conf_key in _SKEW_SPLIT_CONFS
        ):
            return df.hint("rebalance", _PARTITIONS, *partition_columns)
        # Range partitioning costs a sampling pass but does not need AQE. The hash splits skewed partitions.
        atomic_columns = (
            quote_identifier(field.name)
            for field in self.schema
            if isinstance(field.dataType, AtomicType)
        )
        return df.repartitionByRange(*partition_columns, F.xxhash64(*atomic_columns))

    def to_record(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_record(cls, record: dict) -> Self:
        return cls(**record | {"schema": StructType.fromJson(record["schema"])})


def _encode_partition(day: Column, bucket: Column) -> Column:
    """Encode a partition as a single integer, which is much cheaper to observe per row than a string."""
    return F.coalesce(F.unix_date(day).cast("long"), F.lit(_NULL_DAY_SENTINEL)) * (
        KEY_BUCKETS + 1
    ) + (bucket + 1)


def _decode_partition(partition_id: int) -> TablePartition:
    epoch_day, bucket_offset = divmod(partition_id, KEY_BUCKETS + 1)
    return TablePartition(
        None if epoch_day == _NULL_DAY_SENTINEL else EPOCH.date() + epoch_day * DAY,
        bucket_offset - 1,
    )
