"""Validate input lines against a declared schema and load only the valid ones into the target."""

from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadbay.functions.columns import named
from loadbay.operators.records import (
    skip_blank_lines,
    get_valid_records,
    validate_lines,
)
from loadbay.plans.metrics import LoadMetricsCollector, LoadReport
from loadbay.plans.quarantine import load_or_quarantine, mark_for_quarantine
from loadbay.sources.table_folder import Commit, TableFolder, new_version
from loadbay.sources.warehouse import Table


def parse_and_mark_invalid(
    lines: DataFrame, schema: StructType, *, repair: bool = False
) -> DataFrame:
    """Parse lines, marking invalid ones for quarantine with their raw input and ``reason``."""
    validated_df = validate_lines(skip_blank_lines(lines), schema, repair=repair)
    marked_df = mark_for_quarantine(
        validated_df, col("reason").isNotNull(), [*lines.columns, "reason"]
    )
    return marked_df.drop("line", "reason")


def load_validated(
    lines: DataFrame,
    schema: StructType,
    target: Table,
    quarantine: Table,
    *,
    repair: bool = False,
) -> LoadReport:
    """Overwrite the target with valid lines, and the quarantine with invalid ones and their reason.

    Input metadata columns, such as the file name and line number, are written to both tables.
    """
    return load_or_quarantine(
        parse_and_mark_invalid(lines, schema, repair=repair), target, quarantine
    )


def retry_quarantine(
    schema: StructType, target: Table, quarantine: TableFolder
) -> LoadReport:
    """Move quarantined lines that are valid after repair to the target, exactly once.

    They are appended under a label identifying the quarantine version, then removed from the
    quarantine. If a run fails in between, the next one uses that label to skip lines already in the
    target, even if more were quarantined since. If no lines are recovered, neither table changes.
    """

    def get_retry_label(commit: Commit) -> str:
        return f"retry-after-{commit.version.partition('/')[0]}"

    def read_and_repair(commits: tuple[Commit, ...]) -> DataFrame:
        lines = quarantine.read(commits).withColumnRenamed("reason", "_first_reason")
        return validate_lines(lines, schema, repair=True)

    snapshot = quarantine.snapshot()
    metrics = LoadMetricsCollector(target.name)
    is_recovered = col("reason").isNull()
    lines = metrics.counted(read_and_repair(snapshot.commits), written=is_recovered)
    rejected_df = lines.filter(~is_recovered).drop(*schema.names, "reason")
    version = new_version()
    quarantine.stage(rejected_df.withColumnRenamed("_first_reason", "reason"), version)
    if metrics.report().records_written:
        pending_commits = tuple(
            takewhile(
                lambda c: not target.has_label(get_retry_label(c)),
                snapshot.commits[::-1],
            )
        )
        if pending_commits:
            recovered_df = get_valid_records(read_and_repair(pending_commits[::-1]))
            target.append(
                recovered_df.select(*map(named, target.schema.names)),
                get_retry_label(pending_commits[0]),
            )
        quarantine.publish(version, "overwrite", seen=snapshot)
    return metrics.report().with_rest_quarantined()
