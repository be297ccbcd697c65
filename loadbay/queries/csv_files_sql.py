"""DuckDB reference queries for :mod:`loadbay.queries.csv_files`."""

from loadbay.queries.sql_fragments import (
    FIELDS,
    HIRE_COLUMNS,
    HIRE_FIELDS,
    NOT_BLANK,
    NUMBER,
    VALIDATED_HIRES,
    as_exported,
    to_utc,
    strict_timestamp,
    strict_integer,
)

RAW_HIRES = f"""
SELECT f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3, f[5] AS _c4 FROM {HIRE_FIELDS}
"""

TYPED_HIRES = f"SELECT {HIRE_COLUMNS} FROM {VALIDATED_HIRES}"

TYPES_PER_FILE = f"""
SELECT file_name, column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count({strict_integer("value", "INTEGER")}) THEN 'int'
           WHEN count({strict_integer("value")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(value, '{NUMBER}')) THEN 'double'
           WHEN count({strict_timestamp("value")}) THEN 'timestamp'
           WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM (SELECT file_name, unnest(string_split('{HIRE_COLUMNS}', ', ')) AS column_name,
             unnest([f[1], f[2], f[3], f[4], f[5]]) AS value
      FROM (SELECT file_name, CASE WHEN {NOT_BLANK} THEN {FIELDS} END AS f FROM hire_lines))
GROUP BY file_name, column_name
"""

EXPORTED_HIRES = f"""
SELECT id::VARCHAR AS _c0, {as_exported("name")} AS _c1,
       strftime({to_utc("datetime")}, '%Y-%m-%dT%H:%M:%S.%gZ') AS _c2,
       department_id::VARCHAR AS _c3, job_id::VARCHAR AS _c4
FROM hired_employees
"""

# Omits the folder names, which are partly random.
EXPORT_SIZES = """
SELECT 1 AS export_no, 'hired_employees' AS table_name, false AS renamed, count(*) AS record_count
FROM hired_employees
UNION ALL SELECT 2, 'jobs', true, count(*) FROM jobs
UNION ALL SELECT 3, 'departments', true, count(*) FROM departments
"""

_ROUND_TRIP_HIRES = f"""(
SELECT _c0::BIGINT AS id, _c1 AS name, _c2::TIMESTAMPTZ AS datetime,
       _c3::BIGINT AS department_id, _c4::BIGINT AS job_id
FROM ({EXPORTED_HIRES}))"""

RECONCILED_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name,
       (SELECT count({name}) FROM hired_employees) AS source_values,
       (SELECT count({name}) FROM {_ROUND_TRIP_HIRES}) AS copy_values,
       NOT EXISTS (SELECT {name} FROM hired_employees
                   EXCEPT ALL SELECT {name} FROM {_ROUND_TRIP_HIRES}) AS matches"""
    for name in [*HIRE_COLUMNS.split(", "), "*"]
)

UNCHANGED_EXTRACT = "SELECT * FROM staff_extract"

EXPORTED_PEOPLE = f"""
SELECT struct_pack(firstname := {as_exported("name.firstname")},
                   middlename := {as_exported("name.middlename")},
                   lastname := {as_exported("name.lastname")}) AS name,
       {as_exported("id")} AS id, {as_exported("gender")} AS gender, salary
FROM people
"""
