"""Storage for loaded tables: a SQL database if one is configured, otherwise table folders."""

import os
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.sources.sql_database import SqlDatabase, SqlGroup, SqlTable
from loadbay.sources.table_folder import FolderGroup, TableFolder

DEFAULT_SCHEMA = "common"
TableGroup = FolderGroup | SqlGroup


class Table(Protocol):
    """Interface for load targets. A failed or interrupted write leaves the data unchanged."""

    name: str

    @property
    def schema(self) -> StructType: ...

    def read(self) -> DataFrame: ...

    def overwrite(self, rows: DataFrame) -> None: ...

    def append(self, rows: DataFrame, label: str = "") -> None: ...

    def has_label(self, label: str) -> bool: ...


def append_once(table: Table, rows: DataFrame, label: str) -> bool:
    """Append rows using ``label`` as an idempotency key. Return whether they were appended."""
    if table.has_label(label):
        return False
    table.append(rows, label)
    return True


class Warehouse:
    """Provides access to the tables in one database schema.

    Uses the SQL database configured in ``environ``, falling back to tables under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        schema: str = DEFAULT_SCHEMA,
        environ: Mapping[str, str] = os.environ,
    ):
        self.spark = spark
        self._folder = folder
        self._schema = schema
        self._database = SqlDatabase.from_environment(environ)
        self._tables: dict[str, Table] = {}
        if self._database is None and folder is None:
            raise ValueError(
                "neither a SQL database nor a folder for tables is configured"
            )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            qualified_name = f"{self._schema}.{name}"
            self._tables[name] = (
                SqlTable(self.spark, self._database, qualified_name)
                if self._database
                else TableFolder(
                    self.spark, filesystem.join(self._folder, qualified_name)
                )
            )
        return self._tables[name]

    def group(self) -> TableGroup:
        """Return the group of tables in this schema that are overwritten together.

        With folder storage, these tables must also be read through the group.
        """
        if self._database:
            return SqlGroup(self.spark, self._database, self._schema)
        return FolderGroup(
            TableFolder(self.spark, filesystem.join(self._folder, self._schema))
        )
