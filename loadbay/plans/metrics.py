"""Record counts and timings for a load, collected during the write without an extra scan."""

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, lit

from loadbay.sources.warehouse import Table

LOAD_REPORT_SCHEMA = (
    "table_name string, records_read bigint, records_written bigint, "
    "started_at timestamp_ltz, ended_at timestamp_ltz, records_quarantined bigint"
)


class LoadReport(NamedTuple):
    """Record counts and start and end times for one table load."""

    table_name: str
    records_read: int
    records_written: int
    started_at: datetime
    ended_at: datetime
    records_quarantined: int = 0

    def with_rest_quarantined(self) -> "LoadReport":
        """Return a copy that counts every record read but not written as quarantined."""
        return self._replace(
            records_quarantined=self.records_read - self.records_written
        )

    def __str__(self) -> str:
        return (
            f"{self.table_name}: read {self.records_read}, wrote {self.records_written}, "
            f"quarantined {self.records_quarantined}, "
            f"started {self.started_at.isoformat(timespec='seconds')}, "
            f"ended {self.ended_at.isoformat(timespec='seconds')}"
        )


def format_job_summary(reports: Sequence[LoadReport]) -> str:
    """Format one line per table, followed by the job's totals and start and end times."""
    if not reports:
        return "nothing left to load"
    _, read, written, start_times, end_times, quarantined = zip(*reports)
    total = LoadReport(
        "job",
        sum(read),
        sum(written),
        min(start_times),
        max(end_times),
        sum(quarantined),
    )
    return "\n".join(map(str, [*reports, total]))


class LoadMetricsCollector:
    """Times one table load and counts its rows by observing a single write.

    Avoid shuffles between the observation and the write. In a job's final stage, Spark accumulates
    the counts once per partition, so retried tasks are not double-counted.
    """

    def __init__(self, table_name: str):
        self._table_name = table_name
        self._started_at = datetime.now(timezone.utc)
        self._counts = Observation()

    def counted(self, rows: DataFrame, written: Column | bool = True) -> DataFrame:
        """Return ``rows`` unchanged, counting all as read and those matching ``written`` as written."""
        return rows.observe(
            self._counts,
            count(lit(1)).alias("records_read"),
            count_if(lit(written)).alias("records_written"),
        )

    def report(self) -> LoadReport:
        """Return the collected metrics. Call this only after the write has finished."""
        timestamps = {
            "started_at": self._started_at,
            "ended_at": datetime.now(timezone.utc),
        }
        return LoadReport(self._table_name, **self._counts.get, **timestamps)


def append_counted(table: Table, rows: DataFrame, label: str) -> int:
    """Append the rows unless ``label`` is already committed, and return their count either way."""
    if table.has_label(label):
        return rows.count()
    metrics = LoadMetricsCollector(table.name)
    table.append(metrics.counted(rows), label)
    return metrics.report().records_written
