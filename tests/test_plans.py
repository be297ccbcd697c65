"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from loadbay.operators import sizing
from loadbay.operators.changes import (
    label_upserts,
    latest_per_key,
    get_unmatched_target_rows,
)
from loadbay.operators.keys import join_lookup
from loadbay.operators.words import get_top_words
from loadbay.queries import (
    cleaning,
    csv_files,
    hires,
    hires_sql,
    history,
    history_sql,
    loads,
    loads_sql,
    people,
    staff,
    words,
)
from loadbay.queries.datasets import read_table
from loadbay.session import temporary_settings
from loadbay.workspace import materialize
from tests.support import assert_equals_sql, collect_column, get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    cleaning.clean_strings: 0,
    cleaning.clean_keep_layout: 0,
    cleaning.clean_nested_names: 0,
    cleaning.null_string_guard: 0,
    cleaning.truncate_millis_text: 0,
    cleaning.truncate_millis_typed: 0,
    csv_files.csv_read_raw: 0,
    csv_files.csv_read_typed: 0,
    hires.hires_repair_rejected: 0,
    people.people_flatten: 0,
    people.people_name_lines: 0,
    staff.conform_narrow_numbers: 0,
    staff.conform_to_target: 0,
    cleaning.nonprintable_audit: 1,
    csv_files.csv_infer_types: 1,
    history.schema_column_delta: 1,
    history.schema_field_delta: 1,
    staff.cast_loss_report: 1,
    words.word_count_cleaned: 1,
    cleaning.approx_distinct_profile: 2,
    cleaning.approx_text_widths: 2,
    cleaning.text_column_profile: 2,
    hires.delivery_quality_report: 2,
    hires.hires_duplicate_ids: 2,
    history.run_record_totals: 2,
    history.schema_conform_forecast: 2,
    words.approx_frequent_words: 2,
    words.top_words_per_book: 2,
}


def get_pre_shuffle_operators(plan):
    return re.findall(r"Exchange .*\n(?:.*Union\n)?(.*)", plan)


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_scans_once_avoids_python_and_reduces_before_shuffles(
    spark, generated_dir, query
):
    plan = get_physical_plan(query(spark, generated_dir))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan
    operators = get_pre_shuffle_operators(plan)
    assert len(operators) == EXPECTED_SHUFFLE_COUNTS[query]
    assert all(
        "Aggregate" in operator or "WindowGroupLimit" in operator
        for operator in operators
    )


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (people.oldest_age, "age:int"),
        (cleaning.clean_keep_layout, "change_id:bigint,notes:string"),
        (words.word_count_cleaned, "line:string"),
        (csv_files.csv_infer_types, "file_name:string,line:string"),
    ],
)
def test_scan_prunes_unused_columns(spark, generated_dir, query, read):
    assert f"ReadSchema: struct<{read}>" in get_physical_plan(
        query(spark, generated_dir)
    )


def test_line_is_parsed_once_when_filter_uses_all_fields(spark, generated_dir):
    plan = get_physical_plan(hires.hires_overwrite_preview(spark, generated_dir))
    assert plan.count("regexp_extract_all(") == plan.count("split(") == 1


def test_shared_quarantine_is_scanned_once_per_record_schema(spark, odd_dir):
    plan = get_physical_plan(loads.load_hr_consistent(spark, odd_dir))
    assert len(re.findall(r"FileScan parquet \[table_name#", plan)) == 2


def test_top_words_uses_one_shuffle_and_no_global_sort(spark, generated_dir):
    plan = get_physical_plan(
        get_top_words(read_table(spark, generated_dir, "book_lines"))
    )
    assert len(get_pre_shuffle_operators(plan)) == 1
    assert "TakeOrderedAndProject" in plan


def test_word_count_repartitions_only_small_inputs(spark, generated_dir, monkeypatch):
    assert "RoundRobin" in get_physical_plan(words.word_count(spark, generated_dir))
    monkeypatch.setattr(sizing, "_ROW_GROUP_BYTES", 100)
    [operator] = get_pre_shuffle_operators(
        get_physical_plan(words.word_count(spark, generated_dir))
    )
    assert "partial_count" in operator


def test_latest_per_key_partially_aggregates_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id", "string(id) AS text")
    [operator] = get_pre_shuffle_operators(
        get_physical_plan(latest_per_key(df, "key", ["id"]))
    )
    assert "partial_max_by" in operator


def test_lookup_is_broadcast_only_within_size_limit(spark, generated_dir, monkeypatch):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            hires.hires_orphan_keys(spark, generated_dir)
        )
    monkeypatch.setattr(sizing, "BROADCAST_MAX_BYTES", 100)
    orphan_keys_df = hires.hires_orphan_keys(spark, generated_dir)
    assert "Broadcast" not in get_physical_plan(orphan_keys_df)
    assert_equals_sql(orphan_keys_df, hires_sql.MISSING_LOOKUP_IDS, generated_dir)


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_broadcast_depends_on_data_size_not_file_size(
    spark, name_length, is_broadcast
):
    lookup_df = materialize(
        spark.range(100_000).selectExpr("id", f"repeat('x', {name_length}) AS x")
    )
    joined_df = join_lookup(spark.range(10**9).toDF("key"), lookup_df, "key")
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (hires.hires_with_names, hires_sql.ENRICHED_HIRES),
        (hires.resent_files, hires_sql.DUPLICATE_FILES),
        (history.schema_drift_history, history_sql.SOURCE_DRIFT),
        (loads.hires_append_new_files, loads_sql.LOADED_FILES),
        (loads.hires_upsert, loads_sql.MERGED_HIRES),
        (loads.load_hr_consistent, loads_sql.KEY_CHECK_OUTCOMES),
    ],
    ids=["names", "resent files", "drift", "new files", "merge", "related tables"],
)
def test_results_match_sql_without_broadcast(spark, odd_dir, monkeypatch, query, sql):
    monkeypatch.setattr(sizing, "BROADCAST_MAX_BYTES", 0)
    assert_equals_sql(query(spark, odd_dir), sql, odd_dir)


def test_merge_target_is_never_broadcast(spark, generated_dir):
    assert "Broadcast" not in get_physical_plan(
        staff.staff_upsert_preview(spark, generated_dir)
    )
    target_df = read_table(spark, generated_dir, "hired_employees")
    assert "Broadcast" not in get_physical_plan(
        label_upserts(target_df, target_df, "id")
    )


def test_failed_loads_in_schema_history_are_never_broadcast(spark, generated_dir):
    assert "Broadcast" not in get_physical_plan(
        history.schema_gate_verdicts(spark, generated_dir)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_merge_splits_skewed_target_key_across_tasks(spark, hot_key):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "md5(string(id)) AS payload"
    )
    target_df = materialize(skewed_df)
    changes_df = materialize(spark.range(2, 1000).toDF("key"))
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
    }
    with temporary_settings(spark, large_table_settings):
        unmatched_df = materialize(
            get_unmatched_target_rows(target_df, changes_df, "key")
        )
    hot_key_df = unmatched_df.filter(f"key <=> {hot_key}")
    hot_rows_per_task = collect_column(
        hot_key_df.groupBy("_metadata.file_name").count().select("count")
    )
    assert sum(hot_rows_per_task) == 100_000
    assert max(hot_rows_per_task) < 100_000 / 6
