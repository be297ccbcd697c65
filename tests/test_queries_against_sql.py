"""Compare built-in jobs with their reference SQL on generated, edge-case and empty tables."""

import pytest

from loadbay.cli import get_builtin_jobs
from loadbay.queries import (
    cleaning,
    cleaning_sql,
    csv_files,
    csv_files_sql,
    hires,
    hires_sql,
    history,
    history_sql,
    loads,
    loads_sql,
    people,
    people_sql,
    staff,
    staff_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.support import assert_equals_sql

EXPECTED_SQL = {
    cleaning.clean_strings: cleaning_sql.CLEANED_EXTRACT,
    cleaning.clean_keep_layout: cleaning_sql.CLEANED_NOTES,
    cleaning.clean_nested_names: cleaning_sql.CLEANED_PEOPLE,
    cleaning.null_string_guard: cleaning_sql.NULL_ESCAPED_TEXT,
    cleaning.nonprintable_audit: cleaning_sql.NONPRINTABLE_COUNTS,
    cleaning.truncate_millis_text: cleaning_sql.TIMES_AS_TEXT,
    cleaning.truncate_millis_typed: cleaning_sql.FLOORED_TIMES,
    cleaning.add_job_ts: cleaning_sql.TIMESTAMPED_ROWS,
    cleaning.text_column_profile: cleaning_sql.TEXT_PROFILE,
    cleaning.approx_text_widths: cleaning_sql.TEXT_WIDTHS,
    csv_files.csv_read_raw: csv_files_sql.RAW_HIRES,
    csv_files.csv_read_typed: csv_files_sql.TYPED_HIRES,
    csv_files.csv_infer_types: csv_files_sql.TYPES_PER_FILE,
    csv_files.csv_export_table: csv_files_sql.EXPORTED_HIRES,
    csv_files.csv_export_no_overwrite: csv_files_sql.EXPORT_SIZES,
    csv_files.csv_export_reconciliation: csv_files_sql.RECONCILED_COLUMNS,
    csv_files.csv_roundtrip_lossless: csv_files_sql.UNCHANGED_EXTRACT,
    csv_files.people_csv_roundtrip: csv_files_sql.EXPORTED_PEOPLE,
    hires.delivery_quality_report: hires_sql.LINE_QUALITY_PER_FILE,
    hires.hires_repair_rejected: hires_sql.REPAIRED_LINES,
    hires.resent_files: hires_sql.DUPLICATE_FILES,
    hires.hires_overwrite_preview: hires_sql.OVERWRITE_EFFECTS,
    hires.hires_duplicate_ids: hires_sql.DUPLICATE_IDS,
    hires.hires_orphan_keys: hires_sql.MISSING_LOOKUP_IDS,
    hires.hires_with_names: hires_sql.ENRICHED_HIRES,
    hires.hires_by_quarter: hires_sql.QUARTERLY_HIRES,
    hires.departments_above_mean: hires_sql.DEPARTMENTS_ABOVE_MEAN,
    history.schema_gate_verdicts: history_sql.SCHEMA_SYNC_RESULTS,
    history.schema_column_delta: history_sql.COLUMN_DELTAS,
    history.schema_field_delta: history_sql.DEFINITION_DELTAS,
    history.schema_conform_forecast: history_sql.CONFORM_EFFECTS,
    history.schema_drift_history: history_sql.SOURCE_DRIFT,
    history.run_record_totals: history_sql.RUN_TOTALS,
    history.run_daily_health: history_sql.DAILY_RUN_HEALTH,
    loads.load_hr_tables: loads_sql.LOADED_TABLES,
    loads.load_metrics: loads_sql.RECORD_COUNTS,
    loads.load_resume_after_stop: loads_sql.ROW_COUNTS_ACROSS_RESTART,
    loads.load_hires_validated: loads_sql.LOADED_AND_REJECTED_LINES,
    loads.hires_append_new_files: loads_sql.LOADED_FILES,
    loads.hires_upsert: loads_sql.MERGED_HIRES,
    loads.lookup_merge: loads_sql.LOOKUP_OUTCOMES,
    loads.hires_retry_quarantine: loads_sql.LINES_AFTER_RETRY,
    loads.load_hr_consistent: loads_sql.KEY_CHECK_OUTCOMES,
    people.people_flatten: people_sql.FLAT_NAMES,
    people.people_name_lines: people_sql.NAME_LINES,
    people.oldest_age: people_sql.OLDEST_AGE,
    staff.conform_to_target: staff_sql.CONFORMED_EXTRACT,
    staff.conform_narrow_numbers: staff_sql.NARROWED_EXTRACT,
    staff.cast_loss_report: staff_sql.CAST_LOSSES,
    staff.conform_with_quarantine: staff_sql.QUARANTINE_DECISIONS,
    staff.conform_mixed_layouts: staff_sql.HIRES_AND_PEOPLE_AS_STAFF,
    staff.staff_prepare_and_load: staff_sql.PREPARED_STAFF,
    staff.staff_upsert: staff_sql.MERGED_STAFF,
    staff.staff_upsert_preview: staff_sql.UPDATED_VALUES,
    staff.conform_text_widths: staff_sql.LIMIT_VIOLATIONS,
    staff.staff_history: staff_sql.SCD2_VERSIONS,
    staff.merge_metrics: staff_sql.MERGE_COUNTS,
    streams.stream_metrics: streams_sql.STREAM_TOTALS,
    streams.stream_load_hires: streams_sql.ALL_VALID_HIRES,
    streams.stream_hires_upsert: streams_sql.LATEST_HIRES,
    streams.stream_staff_prepare: staff_sql.PREPARED_STAFF,
    streams.stream_cast_loss_monitor: streams_sql.DAILY_CAST_LOSSES,
    streams.stream_word_count: words_sql.BOOK_WORD_COUNTS,
    streams.stream_record_counters: streams_sql.RUN_COUNTERS,
    words.word_top10: words_sql.TOP_WORDS,
    words.word_count: words_sql.DOCUMENT_WORD_COUNTS,
    words.word_count_sorted: words_sql.RANKED_VOCABULARY,
    words.top_words_per_book: words_sql.TOP_WORDS_PER_BOOK,
    words.word_count_cleaned: words_sql.CLEANED_WORD_COUNTS,
}
# Nondeterministic (time-dependent or random) columns. Other tests check their properties.
EXCLUDED_COLUMNS = {
    cleaning.add_job_ts: ["job_ts"],
    csv_files.csv_export_no_overwrite: ["folder_name"],
    loads.load_metrics: ["started_at", "ended_at"],
    staff.staff_prepare_and_load: ["job_ts"],
    staff.staff_upsert: ["job_ts"],
    staff.merge_metrics: ["started_at", "ended_at"],
    streams.stream_metrics: ["records_written"],
    streams.stream_staff_prepare: ["job_ts"],
}
# Queries with approximate results. Other tests check their error bounds.
APPROXIMATE_QUERIES = {
    cleaning.approx_distinct_profile,
    csv_files.csv_infer_types_sampled,
    words.approx_frequent_words,
}


def test_all_builtin_jobs_are_covered():
    assert set(get_builtin_jobs().values()) == EXPECTED_SQL.keys() | APPROXIMATE_QUERIES


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_result_equals_sql(spark, data_dir, query):
    result_df = query(spark, data_dir).drop(*EXCLUDED_COLUMNS.get(query, []))
    assert_equals_sql(result_df, EXPECTED_SQL[query], data_dir)
