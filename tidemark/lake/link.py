"""Read-only access to a whole lake from Spark SQL."""

import threading
import time
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from tidemark.errors import UnsafeOperationError
from tidemark.functions.frames import quote_identifier
from tidemark.functions.sql import run_sql, to_sql_literal
from tidemark.lake.catalog import Lake
from tidemark.lake.pruning import on_needed_days
from tidemark.lake.snapshot import Snapshot
from tidemark.lake.table import LakeTable
from tidemark.session import limit_listing_parallelism, create_scratch_folder
from tidemark.storage import normalize_name


class Link:
    """Exposes every table of the lake at ``location`` as a view in the session catalog.

    A link named ``live`` exposes the lake's ``shop.txns`` as ``live_shop.txns``. Tables and their
    schemas are discovered from the location, so no per-table configuration is needed. The link
    contains only views, which Spark cannot write to. Each view is pinned to one commit, so readers
    see only complete batches and pick up new commits when the link is refreshed.

    Reads through this object refresh the link first once ``refresh_seconds`` have elapsed on
    ``clock``; None disables automatic refresh. As a context manager, the link is attached on entry
    and dropped on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        refresh_seconds: float | None = 60,
        clock: Callable[[], float] = time.monotonic,
    ):
        self.spark = spark
        self.name = normalize_name(name)
        self.refresh_seconds = refresh_seconds
        self._lake = Lake(spark, location)
        self._clock = clock
        self._refreshing = threading.Lock()
        self._refreshed_at: float | None = None
        self._shown: dict[str, Snapshot] = {}
        # This empty database marks the link as existing even when the lake has no tables.
        self._marker_database = f"{self.name}__link"
        self._label = f"read-only lake link {self.name}"

    def __enter__(self) -> Self:
        return self.attach()

    def __exit__(self, *exc_info) -> None:
        self.drop()

    def attach(self) -> Self:
        """Create the link, or take over an existing one with the same name."""
        self._create_database(self._marker_database)
        self.refresh()
        return self

    def exists(self) -> bool:
        return self._marker_database in self._databases()

    def drop(self) -> None:
        """Remove the link from the catalog if it exists. The lake is not modified."""
        for table_name in self._linked_tables():
            self._hide(table_name)
        for database in self._databases():
            # Omit CASCADE so that tables saved here by other users are never dropped.
            self.spark.sql(f"DROP DATABASE {database}")
        self._shown.clear()
        self._refreshed_at = None

    def refresh(self, table_name: str | None = None) -> None:
        """Refresh one table, or all tables, to the latest commit. A full refresh detects new and dropped tables."""
        with self._refreshing:
            if table_name is None:
                self._show_all()
            else:
                self._show(self._lake.table(table_name))

    def tables(self) -> list[str]:
        """List the linked tables as ``schema.table`` names."""
        self._refresh_if_due()
        return self._linked_tables()

    def table(self, name: str) -> DataFrame:
        """Read ``schema.table`` through the link."""
        self._refresh_if_due()
        with limit_listing_parallelism(self.spark):
            return self.spark.table(self.view_name(name))

    def newest_days(self, name: str, num_days: int) -> DataFrame:
        """Read the latest ``num_days`` non-empty dates, or the whole table if it has at most that many."""
        self._refresh_if_due()
        snapshot = self._shown[self._lake.table(name).name]
        query = f"SELECT * FROM {self.view_name(name)}"
        if len(dates := sorted(filter(None, snapshot.days))) <= num_days:
            return self.sql(query)
        time_field = snapshot.layout.schema[snapshot.layout.time_column]
        since = dates[-num_days]
        since = (
            since
            if time_field.dataType == DateType()
            else datetime.fromordinal(since.toordinal())
        )
        return self.sql(
            f"{query} WHERE {quote_identifier(time_field.name)} >= :since",
            {"since": since},
        )

    def sql(self, text: str, args: dict | None = None) -> DataFrame:
        """Run a query on the link's views, with optional ``:name`` parameters. Other statements are rejected.

        If the query filters on a table's time column, only the matching date partitions are listed and read.
        """
        self._refresh_if_due()
        # Only queries are valid inside parentheses, so any other statement fails to parse.
        run_query = partial(
            run_sql, self.spark, f"({text.rstrip().rstrip(';')}\n)", args or {}
        )
        dated_snapshots = {
            self.view_name(name): snapshot
            for name, snapshot in self._shown.items()
            if any(snapshot.days)
        }
        referenced_snapshots = {
            view: snapshot
            for view, snapshot in dated_snapshots.items()
            if view in text.lower()
        }
        try:
            if referenced_snapshots:
                # Fall back to the catalog views if the query depends on their names, e.g. to qualify a column.
                with suppress(AnalysisException):
                    return on_needed_days(run_query, referenced_snapshots)
            with limit_listing_parallelism(self.spark):
                return run_query({})
        except ParseException as error:
            raise UnsafeOperationError(
                f"the link {self.name} runs valid queries only, not {text!r}"
            ) from error

    def view_name(self, table_name: str) -> str:
        """Return the qualified view name for ``schema.table``."""
        return f"{self.name}_{self._lake.table(table_name).name}"

    def _refresh_if_due(self) -> None:
        if self.refresh_seconds is None or self._refreshed_at is None:
            return
        if self._clock() - self._refreshed_at >= self.refresh_seconds:
            self.refresh()

    def _show_all(self) -> None:
        started_at = self._clock()
        lake_tables = self._lake.tables()
        for dropped_name in set(self._linked_tables()).difference(
            table.name for table in lake_tables
        ):
            self._hide(dropped_name)
        for table in lake_tables:
            self._show(table)
        self._refreshed_at = started_at

    def _show(self, table: LakeTable) -> None:
        snapshot = table.snapshot()
        previous = self._shown.get(table.name)
        if previous and (previous.table_id, previous.version) == (
            snapshot.table_id,
            snapshot.version,
        ):
            return
        view = self.view_name(table.name)
        self._create_database(view.partition(".")[0])
        # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        with limit_listing_parallelism(self.spark):
            self.spark.sql(f"{command} VIEW {view} AS {snapshot.view_sql()}")
        self._shown[table.name] = snapshot

    def _hide(self, table_name: str) -> None:
        # Spark resolves a view before dropping it, which triggers a file listing.
        with limit_listing_parallelism(self.spark):
            self.spark.sql(f"DROP VIEW {self.view_name(table_name)}")
        self._shown.pop(table_name, None)

    def _create_database(self, database: str) -> None:
        if not self.spark.catalog.databaseExists(database):
            # Dropping a database deletes its directory, so each gets a new, empty one outside the lake.
            location = to_sql_literal(create_scratch_folder(self.spark))
            self.spark.sql(
                f"CREATE DATABASE {database} COMMENT '{self._label}' LOCATION {location}"
            )
        elif not self._owns(database):
            raise UnsafeOperationError(
                f"database {database} exists and is not part of the link {self.name}"
            )

    def _owns(self, database: str) -> bool:
        return self.spark.catalog.getDatabase(database).description == self._label

    def _databases(self) -> list[str]:
        candidates = self.spark.sql(f"SHOW DATABASES LIKE '{self.name}_*'").collect()
        return [database for (database,) in candidates if self._owns(database)]

    def _linked_tables(self) -> list[str]:
        return sorted(
            f"{database.removeprefix(self.name + '_')}.{view}"
            for database in self._databases()
            for _, view, is_temporary in self.spark.sql(
                f"SHOW VIEWS IN {database}"
            ).collect()
            if not is_temporary
        )
