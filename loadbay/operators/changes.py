"""Change detection between incoming data and a target table, labeled in ``merge_action``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from loadbay.functions.columns import named
from loadbay.operators.frames import Record, summarize

ACTION_COLUMN = "merge_action"


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls sort lowest.

    Partial aggregation keeps one candidate per key in each task before the shuffle, regardless of
    how many rows share a key.
    """
    non_key_values = struct(*(named(name) for name in rows.columns if name != key))
    latest = max_by(non_key_values, struct(*map(named, order)))
    latest_df = rows.groupBy(named(key)).agg(latest.alias("_latest"))
    return latest_df.select(named(key), "_latest.*").select(*map(named, rows.columns))


def _upsert_action(is_matched: Column) -> Column:
    return when(is_matched, "updated").otherwise("inserted").alias(ACTION_COLUMN)


def _select_without_broadcast(
    target_df: DataFrame, key: str, values: Column
) -> DataFrame:
    """Select columns with a sort-merge hint, so a growing table that looks small isn't broadcast."""
    return target_df.select(named(key), values).hint("merge")


def label_upserts(changes_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return changes in the target's columns: ``updated`` if the key exists, else ``inserted``."""
    keys_df = _select_without_broadcast(
        target_df.select(named(key)).distinct(), key, lit(True).alias("_known")
    )
    return changes_df.join(keys_df, key, "left").select(
        *map(named, target_df.columns), _upsert_action(col("_known"))
    )


def filter_newer_changes(
    changes_df: DataFrame,
    target_df: DataFrame,
    key: str,
    version_col: str,
    preserved_cols: Sequence[str] = (),
) -> DataFrame:
    """Return changes with a new key or a newer version than the target. Nulls count as oldest.

    Keys must be unique on both sides. Columns in ``preserved_cols`` keep the target's values.
    """
    target_values = struct(*map(named, [version_col, *preserved_cols])).alias("_stored")
    joined_df = changes_df.join(
        _select_without_broadcast(target_df, key, target_values), key, "left"
    )
    old = col("_stored")
    new_version = named(version_col)
    is_newer = new_version.isNotNull() & (
        old[version_col].isNull() | (new_version > old[version_col])
    )
    columns = [
        old[name].alias(name) if name in preserved_cols else named(name)
        for name in changes_df.columns
    ]
    return joined_df.filter(old.isNull() | is_newer).select(
        *columns, _upsert_action(old.isNotNull())
    )


def get_unmatched_target_rows(
    target_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return target rows with no matching change, including all rows with a null key."""
    return target_df.join(changes_df.select(named(key)), key, "left_anti").to(
        target_df.schema
    )


def summarize_value_changes(
    changes_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Count, per column, how the changes affect the values of matching target rows.

    Each value is ``unchanged``, ``filled`` (was null), ``replaced`` or ``blanked`` (set to null).
    Keys must be unique on both sides.
    """
    value_cols = [
        name for name in changes_df.columns if name not in (key, ACTION_COLUMN)
    ]
    values = struct(*map(named, value_cols))
    matched_df = changes_df.select(named(key), values.alias("_new")).join(
        _select_without_broadcast(target_df, key, values.alias("_old")), key
    )

    def count_changes(name: str) -> Record:
        old = col("_old")[name]
        new = col("_new")[name]
        return {
            "column_name": name,
            "unchanged": count_if(old.eqNullSafe(new)),
            "filled": count_if(old.isNull() & new.isNotNull()),
            "replaced": count_if(old != new),
            "blanked": count_if(old.isNotNull() & new.isNull()),
        }

    return summarize(matched_df, map(count_changes, value_cols))


def diff_lookup(
    target_df: DataFrame, snapshot_df: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Compare a lookup table with a full snapshot and return each entry's merge action.

    Both tables must have ID and label columns, in that order, with unique IDs. ``used_ids`` has one
    column and may contain duplicates. Snapshot entries are ``inserted``, ``updated`` or
    ``unchanged``. Other entries are ``retained`` if still in use, and otherwise ``deleted``.
    """
    present = lit(True)
    old_df = target_df.toDF("id", "old_label").withColumn("in_table", present)
    new_df = snapshot_df.toDF("id", "new_label").withColumn("in_delivery", present)
    used_df = used_ids.toDF("id").distinct().withColumn("in_use", present)
    old_label = col("old_label")
    new_label = col("new_label")
    is_target_only = col("in_delivery").isNull()
    action = (
        when(is_target_only, when(col("in_use"), "retained").otherwise("deleted"))
        .when(col("in_table").isNull(), "inserted")
        .when(old_label.eqNullSafe(new_label), "unchanged")
        .otherwise("updated")
    )
    label = when(is_target_only, old_label).otherwise(new_label)
    joined_df = old_df.join(new_df, "id", "full").join(used_df, "id", "left")
    return joined_df.select("id", label.alias("label"), action.alias(ACTION_COLUMN))
