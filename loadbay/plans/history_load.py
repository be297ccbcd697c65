"""Maintain SCD Type 2 history, handling late-arriving and out-of-order changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadbay.functions.columns import named
from loadbay.operators.changes import ACTION_COLUMN
from loadbay.operators.clean import remove_nonprintable
from loadbay.operators.conform import conform
from loadbay.operators.sizing import broadcast_if_small
from loadbay.operators.versions import build_scd2_versions
from loadbay.plans.extract_load import check_extract
from loadbay.plans.merge import stage_changes
from loadbay.session import run_concurrently
from loadbay.sources.warehouse import Table, append_once
from loadbay.workspace import materialize, scratch_folder


@dataclass(frozen=True)
class HistorySpec:
    """The schema of a change record, with its key, timestamp and tie-break columns.

    All other columns of ``schema`` are tracked for changes.
    """

    schema: StructType
    key: str
    time: str
    tie_break: str

    @property
    def tracked(self) -> Sequence[str]:
        untracked_columns = (self.key, self.time, self.tie_break)
        return [name for name in self.schema.names if name not in untracked_columns]

    def versions(self, changes: DataFrame) -> DataFrame:
        """Build the SCD Type 2 versions for the given changes."""
        return build_scd2_versions(
            changes, self.key, self.time, self.tie_break, self.tracked
        )


def update_history(
    batch_df: DataFrame,
    spec: HistorySpec,
    history: Table,
    change_log: Table,
    quarantine: Table,
    label: str,
) -> None:
    """Rebuild the history for the keys in the batch, leaving all other keys unchanged.

    A late-arriving change can turn a subsequent no-op change into a version, so ``change_log``
    retains every change. Rows with a null key or timestamp are quarantined. The load is idempotent
    per label: rerunning a batch only completes any steps that an interruption left unfinished.
    """
    check_extract(batch_df, spec.schema)
    spark, key = batch_df.sparkSession, spec.key
    has_key_and_time = named(key).isNotNull() & named(spec.time).isNotNull()
    valid_df = conform(remove_nonprintable(batch_df), spec.schema).filter(
        has_key_and_time
    )
    appends = (change_log, valid_df), (quarantine, batch_df.filter(~has_key_and_time))
    run_concurrently(
        spark, (partial(append_once, table, df, label) for table, df in appends)
    )
    if history.has_label(label):
        return
    with scratch_folder(spark, "history") as folder:
        affected_keys = broadcast_if_small(
            materialize(valid_df.select(named(key)).distinct(), folder)
        )
        versions = spec.versions(
            change_log.read().join(affected_keys, key, "left_semi")
        )
        updates = versions.withColumn(ACTION_COLUMN, lit("updated"))
        stage_changes(history, lambda _: updates, key, label).commit()
