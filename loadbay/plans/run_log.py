"""A persistent log of metrics for merges and streaming micro-batches."""

import json
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from loadbay import filesystem

# The four counts after records_quarantined are null for streams.
_SCHEMA = """
    table_name string, label string, records_read bigint, records_written bigint,
    records_quarantined bigint, records_inserted bigint, records_updated bigint,
    target_rows bigint, quarantine_rows bigint, started_at timestamp_ltz, ended_at timestamp_ltz"""


class RunLog:
    """Stores one small JSON file in ``folder`` per table and write label.

    Entries are written atomically, and retried batches are not logged twice. Jobs that write to
    different tables may share a log concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._entries = filesystem.join(folder, "entries")
        self._drafts = filesystem.join(folder, "drafts")

    def add(self, label: str, entry: Mapping[str, object]) -> None:
        """Log an entry, unless one already exists for its ``table_name`` and this label."""
        path = filesystem.join(self._entries, _entry_name(entry["table_name"], label))
        if not filesystem.exists(self._spark, path):
            filesystem.write_text(
                self._spark, path, _to_json({**entry, "label": label})
            )

    def save_draft(
        self, table_name: str, label: str, draft: Mapping[str, object]
    ) -> None:
        """Persist metrics that could not be recomputed if the job failed right after its write."""
        folder = filesystem.join(self._drafts, _entry_name(table_name, label))
        attempt = f"{len(filesystem.list_names(self._spark, folder)):06}"
        filesystem.write_text(
            self._spark, filesystem.join(folder, attempt), _to_json(draft)
        )

    def last_draft(self, table_name: str, label: str) -> dict[str, object] | None:
        """Return the latest attempt's draft, if any, with timestamps as strings."""
        folder = filesystem.join(self._drafts, _entry_name(table_name, label))
        attempts = filesystem.list_names(self._spark, folder)
        if not attempts:
            return None
        return json.loads(
            filesystem.read_text(self._spark, filesystem.join(folder, attempts[-1]))
        )

    def read(self) -> DataFrame:
        """Read the log as a DataFrame with one row per entry."""
        filesystem.make_folder(self._spark, self._entries)
        return self._spark.read.json(self._entries, _SCHEMA, mode="FAILFAST")


def _entry_name(table_name: str, label: str) -> str:
    return f"table-{quote(table_name, safe='')}@{quote(label, safe='')}"


def _to_json(values: Mapping[str, object]) -> str:
    return json.dumps(values, default=datetime.isoformat)
