"""Route each row to its target or a quarantine table in a single pass over the input.

One write partitions the rows into accepted and rejected subfolders. A table folder commits the
accepted partition in place, so only the few quarantined rows are written a second time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from loadbay import filesystem
from loadbay.functions.columns import named
from loadbay.plans.metrics import LoadMetricsCollector, LoadReport
from loadbay.sources.table_folder import QUARANTINE_COL, TableFolder, new_version
from loadbay.sources.warehouse import Table, append_once
from loadbay.workspace import scratch_folder

_ACCEPTED_COL = "_accepted"


def mark_for_quarantine(
    df: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Mark rows matching ``condition`` for quarantine, capturing the ``columns`` to store there."""
    return df.withColumn(QUARANTINE_COL, when(condition, struct(*map(named, columns))))


def load_or_quarantine(
    marked_df: DataFrame, target: Table, quarantine: Table, label: str = ""
) -> LoadReport:
    """Overwrite the quarantine with the marked rows, and the target with the rest.

    Rows are marked by :func:`mark_for_quarantine`. Given a ``label`` not yet committed to the
    target, both tables are appended to instead. The target is written last, so a run that fails
    before then is safe to retry.
    """
    spark = marked_df.sparkSession
    metrics = LoadMetricsCollector(target.name)
    is_accepted = col(_ACCEPTED_COL)
    flagged_df = marked_df.withColumn(_ACCEPTED_COL, col(QUARANTINE_COL).isNull())
    in_place = isinstance(target, TableFolder)
    version = new_version()

    def write_table(table: Table, df: DataFrame) -> None:
        if label:
            append_once(table, df, label)
        else:
            table.overwrite(df)

    with scratch_folder(spark, "split") as temp_folder:
        folder = filesystem.join(target.path if in_place else temp_folder, version)
        metrics.counted(flagged_df, written=is_accepted).write.partitionBy(
            _ACCEPTED_COL
        ).parquet(folder)
        staged_df = spark.read.schema(flagged_df.schema).parquet(folder)
        write_table(
            quarantine, staged_df.filter(~is_accepted).select(f"{QUARANTINE_COL}.*")
        )
        accepted_df = staged_df.filter(is_accepted).drop(QUARANTINE_COL, _ACCEPTED_COL)
        accepted_partition = filesystem.join(version, f"{_ACCEPTED_COL}=true")
        if in_place and filesystem.exists(
            spark, filesystem.join(target.path, accepted_partition)
        ):
            target.adopt(
                accepted_partition,
                accepted_df.schema,
                "append" if label else "overwrite",
                label,
            )
        else:
            write_table(target, accepted_df)
    return metrics.report().with_rest_quarantined()
