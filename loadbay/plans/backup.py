"""Back up tables before a load, and restore their data and types after a failed load.

A backup is a folder with one Parquet folder per table, and a manifest of their schemas and row
counts. The manifest is written last, so an interrupted backup has no manifest.
"""

import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.plans.metrics import LoadMetricsCollector
from loadbay.session import run_concurrently
from loadbay.sources.sql_database import are_in_one_database, overwrite_together
from loadbay.sources.warehouse import Table

_MANIFEST = "manifest.json"


class IncompleteBackupError(ValueError):
    """Raised when a backup fails validation during a restore, before any table is modified."""


def back_up(
    spark: SparkSession, tables: Mapping[str, Table], folder: str, name: str
) -> str:
    """Copy the tables to ``<folder>/<name>``, and return the path that was written.

    Existing backups are never overwritten: if the name is taken, a UUID is appended to it.
    """
    path = filesystem.join(folder, name)
    if filesystem.exists(spark, path):
        path = f"{path}-{uuid.uuid4()}"

    def back_up_table(table_name: str) -> dict[str, object]:
        df = tables[table_name].read()
        collector = LoadMetricsCollector(table_name)
        collector.counted(df).write.parquet(_table_backup_path(path, table_name))
        return {
            "schema": df.schema.jsonValue(),
            "rows": collector.report().records_written,
        }

    entries = run_concurrently(
        spark, (partial(back_up_table, table_name) for table_name in tables)
    )
    manifest = json.dumps(dict(zip(tables, entries)), indent=2)
    filesystem.write_text(spark, filesystem.join(path, _MANIFEST), manifest)
    return path


def restore(spark: SparkSession, path: str, tables: Mapping[str, Table]) -> None:
    """Validate the backup of every table, then overwrite the tables from those backups.

    Tables in the same database are overwritten in one transaction to preserve referential
    integrity; list each table after the tables it references. Other tables are each overwritten
    atomically, and a restore that is interrupted between tables is safe to rerun.
    """
    if not filesystem.exists(spark, filesystem.join(path, _MANIFEST)):
        raise IncompleteBackupError(f"{path} is not a finished backup")
    manifest = json.loads(filesystem.read_text(spark, filesystem.join(path, _MANIFEST)))

    def read_validated_backup(name: str) -> DataFrame:
        if name not in manifest or not filesystem.exists(
            spark, _table_backup_path(path, name)
        ):
            raise IncompleteBackupError(f"{path} lacks the table {name}")
        schema = StructType.fromJson(manifest[name]["schema"])
        df = spark.read.schema(schema).parquet(_table_backup_path(path, name))
        if df.count() != manifest[name]["rows"]:
            raise IncompleteBackupError(
                f"{path} no longer has the rows that {name} had"
            )
        return df

    backups = run_concurrently(
        spark, (partial(read_validated_backup, name) for name in tables)
    )
    replacements = dict(zip(tables.values(), backups))
    if are_in_one_database(list(replacements)):
        overwrite_together(replacements)
    else:
        run_concurrently(
            spark, (partial(table.overwrite, df) for table, df in replacements.items())
        )


def _table_backup_path(path: str, table_name: str) -> str:
    return filesystem.join(path, f"{table_name}.parquet")
