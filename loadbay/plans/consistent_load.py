"""Replacing related tables together, with only the lines that keep their keys intact."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from loadbay.functions.columns import named
from loadbay.operators.records import skip_blank_lines, validate_lines
from loadbay.operators.sizing import broadcast_if_small
from loadbay.plans.metrics import LoadMetricsCollector, LoadReport
from loadbay.plans.quarantine import mark_for_quarantine
from loadbay.session import SKEW_JOIN_SETTINGS, temporary_settings
from loadbay.sources.table_folder import FolderGroup, TableFolder, new_version
from loadbay.sources.warehouse import TableGroup
from loadbay.workspace import materialize, scratch_folder

QUARANTINE = "quarantine"
LOADED = "loaded"


@dataclass(frozen=True)
class TableInput:
    """The input lines for one table, each with a unique ``line_id``.

    The first field of ``record`` is the primary key. Lines with the same key are deduplicated by
    keeping the highest ``order``. ``references`` maps each foreign key to the table it references.
    """

    lines: DataFrame
    record: StructType
    order: Sequence[str] = ("line_id",)
    references: Mapping[str, str] = field(default_factory=dict)


def load_atomically(
    inputs: Mapping[str, TableInput], tables: TableGroup
) -> list[LoadReport]:
    """Overwrite all tables and their shared quarantine, or none of them if the job is interrupted.

    List each table after the tables it references. A table receives the ``line_id`` and parsed
    record of each loaded line. Rejected lines are quarantined unchanged, with their ``table_name``,
    ``line_id`` and ``outcome``: ``invalid``, ``superseded``, or ``unknown_x`` for a foreign key
    ``x_id`` that matches no loaded row in the referenced table.
    """
    collectors = {name: LoadMetricsCollector(name) for name in inputs}
    loaded_dfs = {}
    rejected_dfs = []
    spark = next(iter(inputs.values())).lines.sparkSession
    is_loaded = col("outcome") == LOADED
    in_place = isinstance(tables, FolderGroup)
    version = new_version()
    with scratch_folder(spark, "checks") as folder, temporary_settings(
        spark, SKEW_JOIN_SETTINGS
    ):
        # Folder targets publish validated rows in place. Databases load them from scratch files.
        staging = tables if in_place else FolderGroup(TableFolder(spark, folder))
        for name, table_input in inputs.items():
            df = collectors[name].counted(
                _with_outcome(table_input, loaded_dfs, folder), written=is_loaded
            )
            marked_df = mark_for_quarantine(
                df, ~is_loaded, ["line_id", "outcome", "line"]
            )
            loaded_dfs[name], rejected_df = staging.stage(
                name, marked_df.drop("line", "outcome"), version
            )
            rejected_dfs.append(rejected_df.select(lit(name).alias("table_name"), "*"))
        quarantine = {QUARANTINE: reduce(DataFrame.union, rejected_dfs)}
        if in_place:
            tables.overwrite(quarantine, version)
        else:
            tables.overwrite(loaded_dfs | quarantine)
    return [
        collector.report().with_rest_quarantined() for collector in collectors.values()
    ]


def _with_outcome(
    table_input: TableInput, loaded_dfs: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    key = table_input.record.names[0]
    sort_key = struct(*map(named, table_input.order))
    df = validate_lines(skip_blank_lines(table_input.lines), table_input.record)
    # Only duplicate keys can have superseded lines, and there are usually few enough to broadcast.
    duplicate_keys = (
        df.filter(isnull("reason"))
        .groupBy(named(key))
        .agg(when(count("*") > 1, F.max(sort_key)).alias("_latest"))
        .filter(isnotnull("_latest"))
    )
    df = df.join(broadcast_if_small(materialize(duplicate_keys, folder)), key, "left")
    outcome = when(isnotnull("reason"), "invalid").when(
        sort_key < col("_latest"), "superseded"
    )
    for index, (foreign_key, parent_table) in enumerate(table_input.references.items()):
        key_alias = f"_found_{index}"
        parent_keys = broadcast_if_small(
            loaded_dfs[parent_table].select(
                loaded_dfs[parent_table][0].alias(key_alias)
            )
        )
        df = df.join(parent_keys, named(foreign_key) == col(key_alias), "left")
        is_orphan = named(foreign_key).isNotNull() & isnull(key_alias)
        outcome = outcome.when(is_orphan, f"unknown_{foreign_key.removesuffix('_id')}")
    fields = map(named, table_input.record.names)
    return df.select(
        *fields, "line_id", "line", outcome.otherwise(LOADED).alias("outcome")
    )
