"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.loads`."""

from loadbay.queries.sql_fragments import (
    FIELDS,
    HIRE_COLUMNS,
    NOT_BLANK,
    REPAIRED_HIRES,
    VALID_HIRES,
    VALIDATED_HIRES,
    strict_integer,
)

_TABLES = (
    "(VALUES ('hired_employees'), ('jobs'), ('departments')) AS tables(table_name)"
)
_RECORDS = f"""(
SELECT table_name, {FIELDS} AS f
FROM (SELECT 'hired_employees' AS table_name, line FROM hire_lines
      UNION ALL
      SELECT feed, line FROM lookup_lines WHERE feed IN ('jobs', 'departments'))
WHERE {NOT_BLANK})"""


def _stored_value_sql(position: int) -> str:
    text = f"f[{position}]"
    number = strict_integer(f"f[{position}]", "HUGEINT")
    return (
        f"CASE WHEN count({number}) OVER per_table = count({text}) OVER per_table "
        f"THEN ({number})::VARCHAR ELSE {text} END"
    )


# Assumes every column is inferred as a string or an integer.
LOADED_TABLES = f"""
SELECT table_name, {_stored_value_sql(1)} AS id, {_stored_value_sql(2)} AS label, {_stored_value_sql(3)} AS datetime,
       {_stored_value_sql(4)} AS department_id, {_stored_value_sql(5)} AS job_id
FROM (SELECT table_name, CASE WHEN table_name = 'hired_employees' THEN f ELSE f[1:2] END AS f
      FROM {_RECORDS})
WINDOW per_table AS (PARTITION BY table_name)
"""

# Excludes the start and end timestamps.
RECORD_COUNTS = f"""
SELECT table_name, count(f) AS records_read,
       count(f[1]) FILTER (len(f) = CASE WHEN table_name = 'hired_employees' THEN 5 ELSE 2 END)
           AS records_written
FROM {_TABLES} LEFT JOIN {_RECORDS} USING (table_name)
GROUP BY table_name
"""

ROW_COUNTS_ACROSS_RESTART = f"""
WITH old AS (
    SELECT 'hired_employees' AS table_name, 1 AS loaded_in_run, count(*) AS rows_before
    FROM hired_employees
    UNION ALL SELECT 'jobs', 2, count(*) FROM jobs
    UNION ALL SELECT 'departments', 2, count(*) FROM departments
)
SELECT table_name, rows_before,
       CASE WHEN loaded_in_run = 1 THEN count(f) ELSE rows_before END AS rows_after_stop,
       count(f) AS rows_after_restart, loaded_in_run
FROM old LEFT JOIN {_RECORDS} USING (table_name)
GROUP BY table_name, rows_before, loaded_in_run
"""

LOADED_AND_REJECTED_LINES = f"""
SELECT line_id, {HIRE_COLUMNS} FROM {VALID_HIRES}
UNION ALL BY NAME
SELECT line_id, reason, line AS rejected_line FROM {VALIDATED_HIRES} WHERE reason IS NOT NULL
"""

LOADED_FILES = f"""
SELECT file_name,
       CASE WHEN min(landed_at) < TIMESTAMPTZ '2024-08-15 00:00:00+00' THEN 1 ELSE 2 END
           AS loaded_in_run,
       count(*) FILTER ({NOT_BLANK}) AS records_read, count(id) AS rows_in_target
FROM hire_lines LEFT JOIN (SELECT line_id, id FROM {VALID_HIRES}) USING (line_id)
GROUP BY file_name
"""

MERGED_HIRES = f"""
WITH winners AS (
    SELECT {HIRE_COLUMNS} FROM {VALID_HIRES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT *, 'updated' AS merge_action FROM winners SEMI JOIN hired_employees USING (id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN hired_employees USING (id)
UNION ALL SELECT *, 'kept' FROM hired_employees ANTI JOIN winners USING (id)
"""

LOOKUP_OUTCOMES = f"""
WITH old AS (
    SELECT 'jobs' AS table_name, id, job AS label FROM jobs
    UNION ALL SELECT 'departments', id, department FROM departments
),
new AS (
    SELECT feed AS table_name, id, f[2] AS label
    FROM (SELECT *, {strict_integer("f[1]")} AS id FROM (SELECT *, {FIELDS} AS f FROM lookup_lines))
    WHERE feed IN ('jobs', 'departments') AND len(f) = 2 AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY line_id DESC) = 1
),
used AS (
    SELECT 'jobs' AS table_name, job_id AS id FROM hired_employees
    UNION SELECT 'departments', department_id FROM hired_employees
),
dropped AS (SELECT * FROM old ANTI JOIN new USING (table_name, id))
SELECT new.*, CASE WHEN old.id IS NULL THEN 'inserted'
                   WHEN old.label IS NOT DISTINCT FROM new.label THEN 'unchanged'
                   ELSE 'updated' END AS merge_action
FROM new LEFT JOIN old ON new.table_name = old.table_name AND new.id = old.id
UNION ALL SELECT *, 'retained' FROM dropped SEMI JOIN used USING (table_name, id)
UNION ALL SELECT *, 'deleted' FROM dropped ANTI JOIN used USING (table_name, id)
"""

LINES_AFTER_RETRY = f"""
SELECT line_id, 'loaded' AS state, {HIRE_COLUMNS} FROM {VALID_HIRES}
UNION ALL BY NAME
SELECT line_id, 'recovered' AS state, {HIRE_COLUMNS} FROM {REPAIRED_HIRES} WHERE reason IS NULL
UNION ALL BY NAME
SELECT line_id, 'quarantined' AS state, line AS rejected_line
FROM {REPAIRED_HIRES} WHERE reason IS NOT NULL
"""

KEY_CHECK_OUTCOMES = f"""
WITH entries AS (
    SELECT feed AS table_name, line_id, if(len(f) = 2, {strict_integer("f[1]")}, NULL) AS id,
           f[2] AS name
    FROM (SELECT *, {FIELDS} AS f FROM lookup_lines)
    WHERE feed IN ('jobs', 'departments') AND {NOT_BLANK}
)
SELECT 'hired_employees' AS table_name, line_id,
       CASE WHEN row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) > 1
                THEN 'superseded'
            WHEN department_id IS NOT NULL AND NOT EXISTS (
                FROM entries e WHERE e.table_name = 'departments' AND e.id = h.department_id)
                THEN 'unknown_department'
            WHEN job_id IS NOT NULL AND NOT EXISTS (
                FROM entries e WHERE e.table_name = 'jobs' AND e.id = h.job_id) THEN 'unknown_job'
            ELSE 'loaded' END AS outcome,
       {HIRE_COLUMNS}
FROM {VALID_HIRES} h
UNION ALL BY NAME
SELECT 'hired_employees' AS table_name, line_id, 'invalid' AS outcome
FROM {VALIDATED_HIRES} WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT *, if(line_id = max(line_id) OVER (PARTITION BY table_name, id), 'loaded', 'superseded')
              AS outcome
FROM entries WHERE id IS NOT NULL
UNION ALL BY NAME
SELECT table_name, line_id, 'invalid' AS outcome FROM entries WHERE id IS NULL
"""
