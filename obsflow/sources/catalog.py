"""The warehouse: stored tables under one folder, offered to Spark SQL as ``database.table``."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsflow.sources.files import qualify_path, list_subfolders
from obsflow.sources.stored import WHOLE_TABLE_PART, StoredTable

_TABLE_NAME_PATTERN = re.compile(r"[a-z]\w*\.[a-z]\w*", re.ASCII | re.IGNORECASE)


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been built yet."""


class Warehouse:
    """Tables stored in ``<folder>/<database>/<table>`` and registered as external tables in the session catalog.

    No persistent metastore is needed: ``offer`` discovers and registers tables built by earlier sessions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._linked: set[str] = set()

    def table(self, name: str) -> StoredTable:
        """The storage behind ``database.table``."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not of the form database.table")
        return StoredTable(
            self.spark, f"{self.folder}/{name.lower().replace('.', '/')}"
        )

    def names(self) -> list[str]:
        """List the tables currently stored in this warehouse."""
        return [name for name in self._names_ever_used() if self.table(name).exists()]

    def has(self, name: str) -> bool:
        """Return whether the table is stored in this warehouse or linked to external data."""
        return self.table(name).exists() or name.lower() in self._linked

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot, which is unaffected by later overwrites."""
        table = self.table(name)
        if not table.exists():
            raise MissingTableError(f"Table {name} has not been built in {self.folder}")
        return table.read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return its stored rows. A failed write leaves the existing table intact."""
        stored_df = self.table(name).replace(df)
        self.offer([name])
        return stored_df

    def insert(
        self,
        name: str,
        write_staging: Callable[[str], None],
        *,
        overwrite: bool = False,
    ) -> None:
        """Populate an empty staging table with ``write_staging``, then commit its rows as an append or overwrite.

        Existing files are never modified, so a failure changes nothing and the insert may read from the target table.
        """
        table = self.table(name)
        existing_df = self.spark.table(name)
        version = table.new_version()
        staging_table = f"{name}_{version.replace('-', '_')}"
        self._point(staging_table, table.path(version), existing_df.schema)
        try:
            write_staging(staging_table)
        finally:
            self._forget(staging_table)
        if overwrite:
            table.commit({WHOLE_TABLE_PART: version}, existing_df.schema)
        else:
            if not table.exists():
                table.replace(existing_df)
            table.append_version(version, existing_df.schema)
        self.offer([name])

    def drop(self, name: str) -> None:
        """Drop a table for this and all later sessions without deleting its files."""
        self.table(name).drop()
        self._linked.discard(name.lower())
        self._forget(name)

    def offer(self, names: Iterable[str] | None = None) -> None:
        """Sync the session catalog with the given tables (default: all), whether created, replaced or dropped."""
        for name in self._names_ever_used() if names is None else names:
            table = self.table(name)
            if table.exists():
                self._point(name, table.pattern(), table.schema())
            elif not self.has(name):
                self._forget(name)

    def link(self, name: str, location: str, schema: StructType) -> None:
        """Register the Parquet data at ``location`` as a table. Writes go to a copy, leaving the source unchanged."""
        self._point(name, location, schema)
        self._linked.add(name.lower())

    def _names_ever_used(self) -> list[str]:
        candidates = (
            f"{database}.{table}"
            for database in list_subfolders(self.folder)
            for table in list_subfolders(f"{self.folder}/{database}")
        )
        return [name for name in candidates if _TABLE_NAME_PATTERN.fullmatch(name)]

    def _forget(self, name: str) -> None:
        """Unregister an external table. Managed tables are skipped because dropping them would delete their files."""
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")

    def _point(self, name: str, location: str, schema: StructType) -> None:
        spark = self.spark
        database = name.partition(".")[0]
        location = qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_to_sql_literal(f'{self.folder}/{database}')}"
        )
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} belongs to the catalog, not to this warehouse; drop or rename it"
                )
            if spark.table(name).schema.simpleString() == schema.simpleString():
                spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(location)}"
                )
                return
            spark.sql(f"DROP TABLE {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet LOCATION {_to_sql_literal(location)}"
        )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
