"""Streaming jobs that append to a table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from loadbay.plans.extract_load import prepare
from loadbay.plans.metrics import LoadReport, append_counted
from loadbay.plans.quarantine import load_or_quarantine
from loadbay.plans.validated_load import parse_and_mark_invalid
from loadbay.sources.table_folder import QUARANTINE_COL
from loadbay.sources.warehouse import Table
from loadbay.streaming.micro_batches import BatchCounts, StreamJob


def load_lines(
    lines: DataFrame,
    schema: StructType,
    target: Table,
    quarantine: Table,
    *,
    repair: bool = False,
    report: Callable[[LoadReport], None] = print,
) -> StreamJob:
    """Build a job that appends valid lines to the target and quarantines invalid ones.

    Each batch's metrics are passed to ``report``. Metadata columns on the input, such as the
    source file, are written only to the quarantine table.
    """

    def write_batch(batch_df: DataFrame, label: str) -> BatchCounts:
        if target.has_label(label):
            read_count, rejected_count = batch_df.agg(
                count("*"), count(QUARANTINE_COL)
            ).first()
        else:
            result = load_or_quarantine(batch_df, target, quarantine, label)
            read_count = result.records_read
            rejected_count = result.records_quarantined
        return BatchCounts(read_count, read_count - rejected_count, rejected_count)

    validated_df = parse_and_mark_invalid(lines, schema, repair=repair).drop(
        *lines.columns
    )
    return StreamJob(target.name, validated_df, write_batch, report)


def load_extract(
    extract_df: DataFrame, target: Table, database_kind: str | None = None
) -> StreamJob:
    """Build a job that prepares a streaming extract and appends it to the target.

    A schema mismatch raises an error before the stream starts.
    """

    def write_batch(batch_df: DataFrame, label: str) -> BatchCounts:
        row_count = append_counted(target, batch_df, label)
        return BatchCounts(row_count, row_count)

    return StreamJob(
        target.name, prepare(extract_df, target.schema, database_kind), write_batch
    )
