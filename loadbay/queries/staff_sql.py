"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.staff`."""

from loadbay.queries.sql_fragments import (
    FULL_NAME,
    GRADE_CAST_FAILED,
    SALARY_CAST_FAILED,
    remove_nonprintable,
    truncate_toward_epoch,
    escape_null_literal,
    to_utc,
    lenient_integer,
    lenient_money,
)

CONFORMED_EXTRACT = f"""
SELECT employee_id, department_id, full_name, {lenient_integer("grade")} AS grade,
       {lenient_money("salary")} AS salary, hired_at, updated_at, notes,
       NULL::VARCHAR AS cost_center, NULL::TIMESTAMPTZ AS job_ts
FROM staff_extract
"""

NARROWED_EXTRACT = f"""
SELECT change_id,
       ((badge_no & 2147483647) - (badge_no & 2147483648))::INT AS badge_no,
       CASE WHEN isnan(weekly_hours) THEN 0
            WHEN weekly_hours > 2147483647 THEN 2147483647
            WHEN weekly_hours < -2147483648 THEN -2147483648
            ELSE trunc(weekly_hours) END::INT AS weekly_hours,
       department_id::VARCHAR AS department_id, {to_utc("hired_at")}::DATE AS hired_at
FROM staff_extract
"""

CAST_LOSSES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, nullif('{source}', '') AS source_type, '{target}' AS target_type,
       count({name if source else "NULL"}) AS filled_rows, count(*) FILTER ({cast_failed}) AS lost_rows
FROM staff_extract"""
    for name, source, target, cast_failed in [
        ("employee_id", "bigint", "bigint", "false"),
        ("department_id", "bigint", "bigint", "false"),
        ("full_name", "string", "string", "false"),
        ("grade", "string", "int", GRADE_CAST_FAILED),
        ("salary", "string", "decimal(10,2)", SALARY_CAST_FAILED),
        ("hired_at", "timestamp", "timestamp", "false"),
        ("updated_at", "timestamp", "timestamp", "false"),
        ("notes", "string", "string", "false"),
        ("cost_center", "", "string", "false"),
        ("job_ts", "", "timestamp", "false"),
    ]
)

QUARANTINE_DECISIONS = f"""
SELECT change_id, employee_id, {lenient_integer("grade")} AS grade,
       {lenient_money("salary")} AS salary, grade_lost OR salary_lost AS quarantined,
       CASE WHEN grade_lost AND salary_lost THEN 'grade, salary'
            WHEN grade_lost THEN 'grade' WHEN salary_lost THEN 'salary' END AS lost_columns
FROM (SELECT *, {GRADE_CAST_FAILED} AS grade_lost, {SALARY_CAST_FAILED} AS salary_lost FROM staff_extract)
"""

HIRES_AND_PEOPLE_AS_STAFF = f"""
SELECT *, '' AS origin FROM staff_target WHERE false
UNION ALL BY NAME
SELECT id AS employee_id, department_id, name AS full_name, datetime AS hired_at,
       'hired_employees' AS origin
FROM hired_employees
UNION ALL BY NAME
SELECT {lenient_integer("id", "BIGINT")} AS employee_id, {FULL_NAME} AS full_name,
       try_cast(salary AS DECIMAL(10, 2)) AS salary, 'people' AS origin
FROM people
"""

_PREPARED = f"""(
SELECT change_id, updated_at AS changed_at, employee_id, department_id,
       {remove_nonprintable("full_name")} AS full_name, {lenient_integer(remove_nonprintable("grade"))} AS grade,
       {lenient_money(remove_nonprintable("salary"))} AS salary, {truncate_toward_epoch("hired_at")} AS hired_at,
       {truncate_toward_epoch("updated_at")} AS updated_at, {remove_nonprintable("notes")} AS notes
FROM staff_extract)"""

# The next two queries omit job_ts, which depends on the current time.
PREPARED_STAFF = f"""
SELECT employee_id, department_id, {escape_null_literal("full_name")} AS full_name, grade, salary, hired_at,
       updated_at, {escape_null_literal("notes")} AS notes, NULL::VARCHAR AS cost_center
FROM {_PREPARED}
"""

MERGED_STAFF = f"""
WITH winners AS (
    SELECT * EXCLUDE (change_id, changed_at) FROM {_PREPARED} WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
written AS (
    SELECT w.*, t.cost_center,
           CASE WHEN t.employee_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM winners w LEFT JOIN staff_target t ON w.employee_id = t.employee_id
    WHERE t.employee_id IS NULL OR w.updated_at > coalesce(t.updated_at, '-infinity')
)
SELECT * FROM written
UNION ALL
SELECT * EXCLUDE (job_ts), 'kept' FROM staff_target ANTI JOIN written USING (employee_id)
"""

UPDATED_VALUES = f"""
WITH updated AS (SELECT * FROM ({MERGED_STAFF}) WHERE merge_action = 'updated'),
old AS (
    FROM (SELECT employee_id, COLUMNS(* EXCLUDE (employee_id, job_ts))::VARCHAR FROM staff_target)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (* EXCLUDE employee_id))
),
new AS (
    FROM (SELECT employee_id, COLUMNS(* EXCLUDE employee_id)::VARCHAR FROM updated)
    UNPIVOT INCLUDE NULLS (sent FOR column_name IN (* EXCLUDE employee_id))
)
SELECT column_name,
       count(employee_id) FILTER (held IS NOT DISTINCT FROM sent) AS unchanged,
       count(sent) FILTER (held IS NULL) AS filled,
       count(*) FILTER (held <> sent) AS replaced,
       count(held) FILTER (sent IS NULL) AS blanked
FROM (DESCRIBE SELECT * EXCLUDE (employee_id, job_ts) FROM staff_target)
LEFT JOIN (old JOIN new USING (employee_id, column_name)) USING (column_name)
GROUP BY column_name
"""

LIMIT_VIOLATIONS = f"""
WITH conformed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, change_id, employee_id, department_id, full_name,
           {lenient_integer("grade")} AS grade, {lenient_money("salary")} AS salary, hired_at,
           updated_at, notes, NULL::VARCHAR AS cost_center
    FROM staff_extract
), cells AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, change_id))::VARCHAR FROM conformed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE row_no))
), faults AS (
    SELECT row_no,
           string_agg(column_name, ', ' ORDER BY column_name)
               FILTER (column_name IN ('full_name', 'notes') AND strlen(cell) > max_bytes)
               AS too_long_columns,
           string_agg(column_name, ', ' ORDER BY column_name)
               FILTER (cell IS NULL AND NOT is_nullable) AS missing_columns
    FROM cells JOIN staff_limits USING (column_name) GROUP BY row_no
)
SELECT change_id, employee_id, full_name, grade, salary, notes, too_long_columns, missing_columns,
       coalesce(too_long_columns, missing_columns) IS NOT NULL AS quarantined
FROM conformed LEFT JOIN faults USING (row_no)
"""

SCD2_VERSIONS = f"""
WITH changes AS (
    SELECT employee_id, updated_at, change_id, department_id,
           {lenient_integer(remove_nonprintable("grade"))} AS grade,
           {lenient_money(remove_nonprintable("salary"))} AS salary
    FROM staff_extract WHERE employee_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, updated_at ORDER BY change_id DESC) = 1
), opening AS (
    FROM changes WINDOW in_order AS (PARTITION BY employee_id ORDER BY updated_at)
    QUALIFY row_number() OVER in_order = 1
         OR department_id IS DISTINCT FROM lag(department_id) OVER in_order
         OR grade IS DISTINCT FROM lag(grade) OVER in_order
         OR salary IS DISTINCT FROM lag(salary) OVER in_order
)
SELECT employee_id, row_number() OVER in_time AS version_no, change_id, department_id, grade,
       salary, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to
FROM opening WINDOW in_time AS (PARTITION BY employee_id ORDER BY updated_at)
"""

# Omits wall-clock timestamps. The existing target table is treated as delivery 0.
MERGE_COUNTS = f"""
WITH delivered AS (
    SELECT *,
           CASE source_system WHEN 'payroll' THEN 1 WHEN 'portal' THEN 2 ELSE 3 END AS delivery_no
    FROM staff_extract
), winners AS (
    SELECT delivery_no, employee_id, {truncate_toward_epoch("max(updated_at)")} AS changed_at
    FROM delivered WHERE employee_id IS NOT NULL GROUP BY delivery_no, employee_id
    UNION ALL SELECT 0, employee_id, updated_at FROM staff_target
), actions AS (
    SELECT delivery_no, count(*) OVER earlier = 0 AS is_new,
           changed_at > coalesce(max(changed_at) OVER earlier, '-infinity') AS is_later
    FROM winners WINDOW earlier AS (
        PARTITION BY employee_id ORDER BY delivery_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), counts AS (
    SELECT delivery_no, count(lacks_id) AS records_read,
           count(*) FILTER (lacks_id) AS records_quarantined,
           count(*) FILTER (is_new) AS records_inserted,
           count(*) FILTER (is_later AND NOT is_new) AS records_updated
    FROM (SELECT unnest([1, 2, 3]) AS delivery_no
          UNION ALL BY NAME SELECT delivery_no, employee_id IS NULL AS lacks_id FROM delivered
          UNION ALL BY NAME SELECT * FROM actions WHERE delivery_no > 0)
    GROUP BY delivery_no
)
SELECT *, records_read - records_quarantined - records_inserted - records_updated
              AS records_ignored,
       records_inserted + records_updated AS records_written,
       ((SELECT count(*) FROM staff_target) + sum(records_inserted) OVER so_far)::BIGINT
           AS target_rows,
       (sum(records_quarantined) OVER so_far)::BIGINT AS quarantine_rows
FROM counts WINDOW so_far AS (ORDER BY delivery_no)
"""
