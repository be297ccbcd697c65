"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.hires`."""

from loadbay.queries.sql_fragments import (
    HIRE_COLUMNS,
    REPAIRED_HIRES,
    VALID_HIRES,
    VALIDATED_HIRES,
    to_utc,
)

LINE_QUALITY_PER_FILE = f"""
SELECT l.office, l.file_name, count(*) AS line_count,
       count(*) FILTER (v.line_id IS NULL) AS blank_lines,
       count(*) FILTER (reason = 'field_count') AS wrong_width_lines,
       count(*) FILTER (reason <> 'field_count') AS bad_value_lines,
       count(id) FILTER (reason IS NULL) AS valid_lines,
       count(id) FILTER (reason IS NULL AND list_count(f) < 5) AS incomplete_lines,
       count(id) FILTER (reason IS NULL) - count(DISTINCT id) FILTER (reason IS NULL)
           AS repeated_id_lines
FROM hire_lines l LEFT JOIN {VALIDATED_HIRES} v ON l.line_id = v.line_id
GROUP BY l.office, l.file_name
"""

REPAIRED_LINES = f"""
SELECT line_id, first_reason, {HIRE_COLUMNS} FROM {REPAIRED_HIRES} WHERE reason IS NULL
UNION ALL BY NAME
SELECT line_id, first_reason, reason AS remaining_reason
FROM {REPAIRED_HIRES} WHERE reason IS NOT NULL
"""

DUPLICATE_FILES = """
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY lines ORDER BY landed_at, file_name)
           AS original_file,
       len(lines) AS line_count
FROM (SELECT file_name, list(line ORDER BY line) AS lines, min(landed_at) AS landed_at
      FROM hire_lines GROUP BY file_name)
QUALIFY file_name <> original_file
"""

OVERWRITE_EFFECTS = f"""
WITH
old AS (SELECT id, list_sort(list(row({HIRE_COLUMNS}))) AS held FROM hired_employees GROUP BY id),
new AS (SELECT id, list_sort(list(row({HIRE_COLUMNS}))) AS sent FROM {VALID_HIRES} GROUP BY id)
SELECT id,
       CASE WHEN held IS NULL THEN 'added' WHEN sent IS NULL THEN 'removed' ELSE 'changed' END
           AS effect,
       coalesce(len(held), 0) AS old_rows, coalesce(len(sent), 0) AS new_rows
FROM old FULL JOIN new USING (id)
WHERE held IS DISTINCT FROM sent
"""

DUPLICATE_IDS = """
SELECT id, count(*) AS row_count,
       count(DISTINCT row(name, datetime, department_id, job_id)) AS version_count,
       version_count > 1 AS conflicting
FROM hired_employees WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""

MISSING_LOOKUP_IDS = """
SELECT 'department_id' AS column_name, department_id AS missing_id, count(*) AS row_count,
       count(DISTINCT id) AS employee_count
FROM hired_employees
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments)
GROUP BY department_id
UNION ALL
SELECT 'job_id', job_id, count(*), count(DISTINCT id)
FROM hired_employees WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs)
GROUP BY job_id
"""

ENRICHED_HIRES = """
SELECT h.*, d.department, j.job
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
"""

QUARTERLY_HIRES = f"""
SELECT year(hired)::INT AS hire_year, department_id, job_id, department, job,
       count(*) FILTER (quarter(hired) = 1) AS q1, count(*) FILTER (quarter(hired) = 2) AS q2,
       count(*) FILTER (quarter(hired) = 3) AS q3, count(*) FILTER (quarter(hired) = 4) AS q4
FROM (SELECT DISTINCT *, {to_utc("datetime")} AS hired FROM ({ENRICHED_HIRES}))
WHERE datetime IS NOT NULL
GROUP BY ALL
"""

DEPARTMENTS_ABOVE_MEAN = f"""
SELECT *, sum(hires) OVER (PARTITION BY hire_year) / (SELECT count(*) FROM departments)
              AS mean_hires
FROM (SELECT year({to_utc("datetime")})::INT AS hire_year, department_id, department,
             count(*) AS hires
      FROM (SELECT DISTINCT * FROM hired_employees) h JOIN departments d ON h.department_id = d.id
      WHERE datetime IS NOT NULL
      GROUP BY ALL)
QUALIFY hires > mean_hires
"""
