"""Run streaming queries that write each micro-batch through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadbay.plans.metrics import LoadReport
from loadbay.plans.run_log import RunLog

# The first foreachBatch call in a process starts the Py4J callback server, and that startup is
# not thread-safe.
_REGISTRATION_LOCK = Lock()


class BatchCounts(NamedTuple):
    """Counts of records read, written (inserted or replaced) and quarantined in a micro-batch."""

    read: int
    written: int
    quarantined: int = 0


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes each micro-batch to the table ``name``.

    Spark replays the last batch after a failure, so ``store`` must be idempotent. It receives a
    batch label that is stable across replays. For an already committed label, it must write
    nothing and return the same counts. ``report`` is called for every attempt, while ``log``
    records each batch only once.
    """

    name: str
    stream: DataFrame
    store: Callable[[DataFrame, str], BatchCounts]
    report: Callable[[LoadReport], None] = print
    log: RunLog | None = None

    def logged(self, log: RunLog | None) -> "StreamJob":
        """Return a copy of the job that logs each batch's counts, start time and end time."""
        return replace(self, log=log)

    def start(
        self, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _REGISTRATION_LOCK:
            writer = self.stream.writeStream.foreachBatch(self._store_batch)
        return writer.trigger(**trigger).start(checkpointLocation=str(checkpoint_path))

    def catch_up(self, checkpoint_path: str) -> None:
        """Process all data that has arrived since the checkpoint, then stop."""
        self.start(checkpoint_path).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep labels unique.
        query_id = self.stream.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"batch-{batch_id}-of-{query_id}"
        started_at = datetime.now(timezone.utc)
        read, written, quarantined = self.store(batch_df, label)
        ended_at = datetime.now(timezone.utc)
        report = LoadReport(self.name, read, written, started_at, ended_at, quarantined)
        if self.log:
            self.log.add(label, report._asdict())
        self.report(report)
