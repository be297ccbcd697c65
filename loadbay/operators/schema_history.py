"""Schema validation for many loads at once, based on a table of recorded schemas.

The input has one row per column and side of a load: ``table_name``, ``load_id``, ``side``
(``source`` or ``target``), ``field_no``, ``column_name``, ``data_type``, ``is_nullable`` and
``field_meta``. Sides are compared as multisets, and all strings must match exactly. Work is
partitioned by load and column name, so a table with many loads does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    every,
    greatest,
    lead,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from loadbay.functions.type_names import is_lossless_conversion
from loadbay.operators.frames import explode_records
from loadbay.operators.ordering import with_previous_value
from loadbay.operators.sizing import broadcast_if_small
from loadbay.workspace import materialize

_LOAD_KEY_COLUMNS = ("table_name", "load_id")
_DEFINITION_COLUMNS = ("column_name", "data_type", "is_nullable", "field_meta")


def _filter_source_and_target(fields: DataFrame) -> DataFrame:
    side = col("side")
    return fields.filter(side.isin("source", "target")).withColumn(
        "in_source", side == "source"
    )


def _find_count_mismatches(
    fields: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    in_source = col("in_source")
    source_count = col("source_count")
    target_count = col("target_count")
    return (
        _filter_source_and_target(fields)
        .groupBy(*_LOAD_KEY_COLUMNS, *compare_columns)
        .agg(
            count_if(in_source).alias("source_count"),
            count_if(~in_source).alias("target_count"),
        )
        .filter(source_count != target_count)
        .withColumn(
            "surplus_side",
            when(source_count > target_count, "source").otherwise("target"),
        )
    )


def compute_column_deltas(fields: DataFrame) -> DataFrame:
    """Return each load's column names whose source and target counts differ, with both counts."""
    return _find_count_mismatches(fields, ["column_name"])


def compute_definition_deltas(fields: DataFrame) -> DataFrame:
    """Return each load's column definitions that occur more often on one side, with the surplus."""
    return (
        _find_count_mismatches(fields, _DEFINITION_COLUMNS)
        .withColumn("surplus", F.abs(col("source_count") - col("target_count")))
        .drop("source_count", "target_count")
    )


def check_schema_sync(fields: DataFrame) -> DataFrame:
    """Check per load whether column names, name and type pairs, and full definitions match.

    ``delta_columns`` is the text of the validation warning. It lists, in order, the unmatched
    column names of the side with more columns (the target on a tie). Each column on the other
    side matches the earliest unmatched column with the same name.
    """
    columns = _filter_source_and_target(fields)
    in_source = col("in_source")

    def format_unmatched_names(side_filter: Column) -> Column:
        # Collect only the names needed for the load's warning, which keeps the list small.
        column = when(
            side_filter & col("is_left_over"), struct("field_no", "column_name")
        )
        return array_join(sort_array(collect_list(column))["column_name"], ", ")

    failures = (
        _find_mismatched_columns(columns)
        .groupBy(*_LOAD_KEY_COLUMNS)
        .agg(
            every("name_ok").alias("names_ok"),
            every("type_ok").alias("types_ok"),
            lit(False).alias("passed"),
            format_unmatched_names(in_source).alias("source_delta"),
            format_unmatched_names(~in_source).alias("target_delta"),
        )
    )
    loads = columns.groupBy(*_LOAD_KEY_COLUMNS).agg(
        (F.sum(_side_sign()) > 0).alias("source_is_wider")
    )
    delta = when(col("source_is_wider"), col("source_delta")).otherwise(
        col("target_delta")
    )
    return (
        loads.join(failures.hint("merge"), list(_LOAD_KEY_COLUMNS), "left")
        .select(
            *_LOAD_KEY_COLUMNS,
            "names_ok",
            "types_ok",
            "passed",
            delta.alias("delta_columns")
        )
        .fillna(
            {"names_ok": True, "types_ok": True, "passed": True, "delta_columns": ""}
        )
    )


def _side_sign() -> Column:
    return when(col("in_source"), 1).otherwise(-1)


def _find_mismatched_columns(columns: DataFrame) -> DataFrame:
    """Return the columns that differ between source and target. Matching loads yield no rows.

    Columns with the same name are sorted by definition, and a running sum adds 1 for each source
    column and subtracts 1 for each target column. The sides match if the sum returns to zero after
    every definition, and their types match if it does so after every type.
    """
    name_window = Window.partitionBy(*_LOAD_KEY_COLUMNS, "column_name")
    running_window = name_window.orderBy("data_type", "is_nullable", "field_meta")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    balance = col("balance")
    name_balance = col("name_balance")
    # If a name occurs more often on one side, its last occurrences on that side are unmatched.
    on_surplus_side = name_balance * _side_sign() > 0
    reverse_rank = row_number().over(
        name_window.orderBy(on_surplus_side.desc(), desc("field_no"))
    )
    return (
        columns.withColumns(
            {
                "balance": F.sum(_side_sign()).over(running_window),
                "name_balance": F.sum(_side_sign()).over(full_window),
                "next_type": lead("data_type").over(running_window),
            }
        )
        .filter((balance != 0) | (name_balance != 0))
        .withColumns(
            {
                "name_ok": name_balance == 0,
                "type_ok": (balance == 0)
                | col("next_type").eqNullSafe(col("data_type")),
                "is_left_over": reverse_rank <= F.abs(name_balance),
            }
        )
    )


def predict_conform_effects(fields: DataFrame) -> DataFrame:
    """Predict the ``effect`` of conforming source to target, per load and mismatched column.

    ``widened`` and ``null_filled`` are safe. ``narrowed`` and ``dropped`` may lose data.
    ``missing_required`` fails the write, and ``ambiguous`` indicates a duplicate column name.
    Columns with the same name and type on both sides are excluded first.
    """
    balance = col("balance")
    in_source = col("in_source")
    source_type = col("source_type")
    target_type = col("target_type")
    unmatched = (
        _filter_source_and_target(fields)
        .groupBy(*_LOAD_KEY_COLUMNS, "column_name", "data_type")
        .agg(
            F.sum(_side_sign()).alias("balance"),
            bool_or(~in_source & ~col("is_nullable")).alias("is_required"),
        )
        .filter(balance != 0)
    )
    columns = unmatched.groupBy(*_LOAD_KEY_COLUMNS, "column_name").agg(
        F.min(when(balance > 0, col("data_type"))).alias("source_type"),
        F.min(when(balance < 0, col("data_type"))).alias("target_type"),
        F.sum(when(balance > 0, balance)).alias("source_count"),
        F.sum(when(balance < 0, -balance)).alias("target_count"),
        bool_or("is_required").alias("is_required"),
    )
    effect = (
        when(greatest("source_count", "target_count") > 1, "ambiguous")
        .when(target_type.isNull(), "dropped")
        .when(source_type.isNull() & col("is_required"), "missing_required")
        .when(source_type.isNull(), "null_filled")
        .when(is_lossless_conversion(target_type, source_type), "widened")
        .otherwise("narrowed")
    )
    return columns.select(
        *_LOAD_KEY_COLUMNS,
        "column_name",
        source_type,
        target_type,
        effect.alias("effect")
    )


def detect_source_drift(fields: DataFrame) -> DataFrame:
    """Return the source columns added, dropped or retyped since the table's previous load.

    If a load has duplicate column names, the first occurrence is used.
    """
    source_fields = fields.filter(col("side") == "source")
    loads = source_fields.select(*_LOAD_KEY_COLUMNS).distinct()
    load_pairs = with_previous_value(loads, "table_name", "load_id", "previous_load_id")
    load_pairs = materialize(load_pairs.dropna(subset="previous_load_id"))
    # A load is compared twice: as the new side of one pair and as the old side of the next.
    pair_members = load_pairs.select(
        "*",
        explode_records(
            [
                {"member_id": col("load_id"), "is_new": True},
                {"member_id": col("previous_load_id"), "is_new": False},
            ]
        ),
    )
    is_new = col("is_new")
    old_type = col("old_type")
    new_type = col("new_type")
    drift = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    group_keys = (*_LOAD_KEY_COLUMNS, "column_name", "previous_load_id")
    return (
        source_fields.withColumnRenamed("load_id", "member_id")
        .join(broadcast_if_small(pair_members), ["table_name", "member_id"])
        .groupBy(*group_keys)
        .agg(
            min_by("data_type", when(~is_new, col("field_no"))).alias("old_type"),
            min_by("data_type", when(is_new, col("field_no"))).alias("new_type"),
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(*group_keys, drift.alias("drift"), old_type, new_type)
    )
