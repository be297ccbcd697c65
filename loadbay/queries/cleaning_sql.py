"""DuckDB reference queries for :mod:`loadbay.queries.cleaning`."""

from loadbay.queries.sql_fragments import (
    PRINTABLE,
    remove_nonprintable,
    truncate_toward_epoch,
    escape_null_literal,
    to_utc,
    unpivot_columns,
)

_TEXT_COLUMNS = ("full_name", "grade", "salary", "notes", "source_system")
_NOTES_WITH_WHITESPACE = remove_nonprintable("notes", keep=r"\n\t")

CLEANED_EXTRACT = f"""
SELECT * REPLACE ({", ".join(f"{remove_nonprintable(name)} AS {name}" for name in _TEXT_COLUMNS)})
FROM staff_extract
"""

CLEANED_NOTES = f"""
SELECT change_id, kept AS notes, coalesce(length(notes) - length(kept), 0)::INT AS removed_chars
FROM (SELECT *, {_NOTES_WITH_WHITESPACE} AS kept FROM staff_extract)
"""

CLEANED_PEOPLE = f"""
SELECT {remove_nonprintable("id")} AS id,
       CASE WHEN name IS NOT NULL THEN struct_pack(
           firstname := {remove_nonprintable("name.firstname")},
           middlename := {remove_nonprintable("name.middlename")},
           lastname := {remove_nonprintable("name.lastname")}) END AS name,
       {remove_nonprintable("gender")} AS gender, salary, age
FROM people
"""

NULL_ESCAPED_TEXT = f"""
SELECT change_id, {", ".join(f"{escape_null_literal(name)} AS {name}" for name in _TEXT_COLUMNS)}
FROM staff_extract
"""

NONPRINTABLE_COUNTS = f"""
SELECT column_name, unicode(found) AS code_point,
       count(*) AS occurrences, count(DISTINCT value_no) AS rows_affected
FROM (SELECT column_name, value_no, unnest(regexp_extract_all(value, '[^{PRINTABLE}]')) AS found
      FROM (SELECT *, row_number() OVER () AS value_no
            FROM {unpivot_columns("staff_extract", _TEXT_COLUMNS)}))
GROUP BY ALL
"""

TIMES_AS_TEXT = f"""
SELECT change_id,
       strftime({to_utc(truncate_toward_epoch("hired_at"))}, '%Y-%m-%d %H:%M:%S') AS hired_at,
       strftime({to_utc(truncate_toward_epoch("updated_at"))}, '%Y-%m-%d %H:%M:%S') AS updated_at,
       last_badge_in
FROM staff_extract
"""

FLOORED_TIMES = f"""
SELECT change_id,
       make_timestamptz(epoch_us(date_trunc('second', {to_utc("hired_at")}))) AS hired_at,
       make_timestamptz(epoch_us(date_trunc('second', {to_utc("updated_at")}))) AS updated_at,
       date_trunc('second', last_badge_in) AS last_badge_in
FROM staff_extract
"""

# Omits the job timestamp values, which depend on the current time.
TIMESTAMPED_ROWS = """
SELECT 'staff_extract' AS table_name, employee_id, 'JOB_TS' AS stamp_column FROM staff_extract
UNION ALL
SELECT 'staff_target', employee_id, 'job_ts' FROM staff_target
"""

TEXT_PROFILE = " UNION ALL ".join(rf"""
SELECT '{name}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({name} IS NULL) AS null_rows,
       count(*) FILTER ({name} = '') AS empty_rows,
       count(*) FILTER ({name} = 'null') AS null_text_rows,
       count(*) FILTER (regexp_matches({name}, '^[\x00-\x20]|[\x00-\x20]$')) AS padded_rows,
       count(*) FILTER (regexp_matches({name}, '[\r\n]')) AS multiline_rows,
       count(DISTINCT {name}) AS distinct_values,
       max(length({name}))::INT AS max_chars, max(strlen({name}))::INT AS max_bytes
FROM staff_extract""" for name in _TEXT_COLUMNS)

TEXT_WIDTHS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {percent} AS coverage_pct, count({name}) AS value_count,
       list_sort(list(strlen({name})), 'ASC', 'NULLS LAST')
           [(count({name}) * {percent} + 99) // 100]::INT AS width_bytes
FROM staff_extract""" for name in _TEXT_COLUMNS for percent in (50, 90, 99, 100))
