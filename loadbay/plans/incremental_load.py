"""Incrementally append the files that have landed since the last run, each exactly once.

Input lines have ``file_name``, ``landed_at`` and ``line`` columns. A ledger of loaded files
persists across runs. Ledger entries and data rows are both staged under the same version before
either is published. Publishing the rows is the commit point: if a run is interrupted right after
it, the next run publishes the ledger entries.

If the lines are read from storage, the ledger also tracks which *inputs* (the physical source
files) are fully processed. Later runs skip those files, so the cost of a run depends only on the
new data, however late it arrives.
"""

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    every,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.functions.columns import is_in_set
from loadbay.functions.text import is_blank
from loadbay.operators.records import get_valid_records, validate_lines
from loadbay.operators.sizing import broadcast_if_small
from loadbay.sources.table_folder import TableFolder, new_version
from loadbay.workspace import materialize, scratch_folder

LEDGER_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("loaded_in_run", "integer")
    .add("records_read", "long")
)
_INPUTS_SCHEMA = StructType().add("input", "long")
# Commit label for target appends that have a ledger version with the same name.
_NEW_FILES_LABEL = "new-files"
_KIND_COL = "_kind"


def append_new_files(
    lines: DataFrame,
    schema: StructType,
    target: TableFolder,
    ledger: TableFolder,
    run_number: int,
    landed_before: datetime | None = None,
) -> int:
    """Append the valid lines of files not yet in the ledger, and return the number of new files.

    If ``landed_before`` is set, files whose earliest line landed at or after that cutoff are
    deferred to a later run.
    """
    spark = target.spark
    _publish_pending_entries(target, ledger)
    processed_inputs = TableFolder(
        spark, filesystem.join(ledger.path, "inputs"), _INPUTS_SCHEMA
    )
    lines = _filter_unprocessed_inputs(lines, processed_inputs)
    with scratch_folder(spark, "landed_files") as folder:
        files = materialize(
            _classify_landed_files(lines, ledger.read(), landed_before), folder
        )
        state_counts = dict(files.groupBy("state").count().collect())
        if "new" in state_counts:
            skipped_files = broadcast_if_small(
                files.filter(col("state") != "new").select("file_name")
            )
            new_lines = lines.select("file_name", "line").join(
                skipped_files, "file_name", "left_anti"
            )
            _append_and_update_ledger(new_lines, schema, target, ledger, run_number)
        if state_counts:
            grouped_inputs = files.select(
                explode("inputs").alias("input"), "state"
            ).groupBy("input")
            input_status = grouped_inputs.agg(
                every(col("state") != "waiting").alias("is_finished")
            )
            processed_inputs.append(input_status.filter("is_finished").select("input"))
    return state_counts.get("new", 0)


def _filter_unprocessed_inputs(
    lines: DataFrame, processed_inputs: TableFolder
) -> DataFrame:
    """Return the lines of unprocessed source files, with the file's fingerprint in ``input``.

    Modifying a file changes its fingerprint, so it is treated as a new input.
    """
    try:
        metadata = lines.metadataColumn("_metadata")
    except AnalysisException:
        return lines.withColumn("input", lit(None).cast("long"))
    fingerprint = xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    processed_fingerprints = [row.input for row in processed_inputs.read().collect()]
    return lines.filter(~is_in_set(fingerprint, processed_fingerprints)).withColumn(
        "input", fingerprint
    )


def _classify_landed_files(
    lines: DataFrame, ledger: DataFrame, landed_before: datetime | None
) -> DataFrame:
    """Return one row per file with its ``inputs`` and its ``state``: loaded, waiting or new."""
    is_due = lit(True) if landed_before is None else F.min("landed_at") < landed_before
    state = when(col("loaded_in_run").isNotNull(), "loaded").when(col("is_due"), "new")
    return (
        lines.groupBy("file_name")
        .agg(is_due.alias("is_due"), collect_set("input").alias("inputs"))
        .join(ledger.hint("merge"), "file_name", "left")
        .select("file_name", "inputs", state.otherwise("waiting").alias("state"))
    )


def _append_and_update_ledger(
    lines: DataFrame,
    schema: StructType,
    target: TableFolder,
    ledger: TableFolder,
    run_number: int,
) -> None:
    """Append the valid records to the target and record their files in the ledger.

    Lines are staged in a single pass, partitioned by validation status. The ledger counts are
    computed from the staged files.
    """
    spark = target.spark
    version = new_version()
    status = col(_KIND_COL)
    validated = validate_lines(lines, schema)
    records = target.aligned(get_valid_records(validated))
    status_expr = when(is_blank(col("line")), "blank").when(isnull("reason"), "valid")
    classified = validated.withColumn(_KIND_COL, status_expr.otherwise("invalid"))
    classified = classified.to(
        StructType([*records.schema, classified.schema[_KIND_COL]])
    )
    classified.write.partitionBy(_KIND_COL).parquet(target.folder_of(version))

    staged = spark.read.schema(classified.schema).parquet(target.folder_of(version))
    entries = staged.groupBy("file_name").agg(
        lit(run_number).alias("loaded_in_run"),
        count_if(status != "blank").alias("records_read"),
    )
    ledger.stage(ledger.aligned(entries), version)
    valid_partition = filesystem.join(version, f"{_KIND_COL}=valid")
    if not filesystem.exists(spark, target.folder_of(valid_partition)):
        target.stage(records.limit(0), valid_partition)
    target.publish(valid_partition, "append", _NEW_FILES_LABEL)
    ledger.publish(version, "append")


def _publish_pending_entries(target: TableFolder, ledger: TableFolder) -> None:
    published_versions = {commit.version for commit in ledger.commits()}
    for commit in target.commits():
        version = commit.version.partition("/")[0]
        if commit.label == _NEW_FILES_LABEL and version not in published_versions:
            ledger.publish(version, "append")
