"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.history`."""

from loadbay.queries.sql_fragments import to_utc


def _schemas_match_sql(columns: str) -> str:
    source, target = (
        f"list_sort(list(row({columns})) FILTER (side = '{side}'))"
        for side in ("source", "target")
    )
    return f"{source} IS NOT DISTINCT FROM {target}"


def _count_mismatches_sql(columns: str) -> str:
    return f"""
SELECT table_name, load_id, {columns},
       count(*) FILTER (side = 'source') AS source_count,
       count(*) FILTER (side = 'target') AS target_count,
       CASE WHEN source_count > target_count THEN 'source' ELSE 'target' END AS surplus_side
FROM schema_fields
GROUP BY table_name, load_id, {columns} HAVING source_count <> target_count
"""


SCHEMA_SYNC_RESULTS = f"""
WITH fields AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, load_id, side, column_name
                                 ORDER BY field_no) AS nth
    FROM schema_fields WHERE side IN ('source', 'target')
),
loads AS (
    SELECT table_name, load_id,
           {_schemas_match_sql("column_name")} AS names_ok,
           {_schemas_match_sql("column_name, data_type")} AS types_ok,
           {_schemas_match_sql("column_name, data_type, is_nullable, field_meta")} AS passed,
           CASE WHEN 2 * count(*) FILTER (side = 'source') > count(*) THEN 'source'
                ELSE 'target' END AS side
    FROM fields GROUP BY table_name, load_id
),
unmatched AS (
    SELECT table_name, load_id, side, string_agg(column_name, ', ' ORDER BY field_no) AS names
    FROM (SELECT * FROM fields
          QUALIFY count(*) OVER (PARTITION BY table_name, load_id, column_name, nth) = 1)
    GROUP BY table_name, load_id, side
)
SELECT table_name, load_id, names_ok, types_ok, passed, coalesce(names, '') AS delta_columns
FROM loads LEFT JOIN unmatched USING (table_name, load_id, side)
"""

COLUMN_DELTAS = _count_mismatches_sql("column_name")

DEFINITION_DELTAS = f"""
SELECT * EXCLUDE (source_count, target_count), abs(source_count - target_count) AS surplus
FROM ({_count_mismatches_sql("column_name, data_type, is_nullable, field_meta")})
"""

CONFORM_EFFECTS = r"""
WITH source AS (
    SELECT table_name, load_id, column_name, data_type FROM schema_fields WHERE side = 'source'
),
target AS (
    SELECT table_name, load_id, column_name, data_type FROM schema_fields WHERE side = 'target'
),
offered AS (
    SELECT table_name, load_id, column_name, min(data_type) AS source_type, count(*) AS sources
    FROM (FROM source EXCEPT ALL FROM target) GROUP BY ALL
),
wanted AS (
    SELECT table_name, load_id, column_name, min(data_type) AS target_type, count(*) AS targets
    FROM (FROM target EXCEPT ALL FROM source) GROUP BY ALL
),
required AS (
    SELECT DISTINCT table_name, load_id, column_name, data_type AS target_type, true AS is_required
    FROM schema_fields WHERE side = 'target' AND NOT is_nullable
),
-- The exact number types, with the bound of their values and their digits after the point.
exact(data_type, bound, scale) AS (
    VALUES ('tinyint', 2 ** 7, 0), ('smallint', 2 ** 15, 0), ('int', 2 ** 31, 0),
           ('bigint', 2 ** 63, 0)
    UNION
    SELECT data_type, 10 ** (arguments[1] - arguments[2]), arguments[2]
    FROM (SELECT data_type, regexp_extract_all(data_type, '\d+')::INT[] AS arguments
          FROM schema_fields WHERE regexp_full_match(data_type, 'decimal\(\d\d?,\d\d?\)'))
)
SELECT table_name, load_id, column_name, source_type, target_type,
       CASE WHEN sources > 1 OR targets > 1 THEN 'ambiguous'
            WHEN targets IS NULL THEN 'dropped'
            WHEN sources IS NULL THEN if(is_required, 'missing_required', 'null_filled')
            WHEN (s.bound <= t.bound AND s.scale <= t.scale)
              OR (target_type = 'double' AND s.bound <= 2 ** 53 AND s.scale = 0)
              OR (target_type = 'double' AND source_type = 'float')
              OR (target_type IN ('timestamp', 'timestamp_ntz') AND source_type = 'date')
              OR (target_type = 'string' AND NOT regexp_matches(source_type, '<|^binary$'))
                THEN 'widened'
            ELSE 'narrowed' END AS effect
FROM offered FULL JOIN wanted USING (table_name, load_id, column_name)
LEFT JOIN required USING (table_name, load_id, column_name, target_type)
LEFT JOIN exact s ON s.data_type = source_type
LEFT JOIN exact t ON t.data_type = target_type
"""

SOURCE_DRIFT = """
WITH fields AS (
    SELECT table_name, load_id, column_name, arg_min(data_type, field_no) AS data_type
    FROM schema_fields WHERE side = 'source' GROUP BY ALL
),
steps AS (
    SELECT *, lag(load_id) OVER (PARTITION BY table_name ORDER BY load_id) AS previous_load_id
    FROM (SELECT DISTINCT table_name, load_id FROM fields)
    QUALIFY previous_load_id IS NOT NULL
),
old AS (
    SELECT s.*, column_name, data_type AS old_type
    FROM steps s JOIN fields f ON f.table_name = s.table_name AND f.load_id = s.previous_load_id
),
new AS (
    SELECT s.*, column_name, data_type AS new_type
    FROM steps s JOIN fields f ON f.table_name = s.table_name AND f.load_id = s.load_id
)
SELECT table_name, load_id, column_name, previous_load_id,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS drift,
       old_type, new_type
FROM old FULL JOIN new USING (table_name, load_id, previous_load_id, column_name)
WHERE old_type IS DISTINCT FROM new_type
"""

RUN_TOTALS = """
SELECT run_id,
       first(app_name ORDER BY event_at, event_id) FILTER (event_type = 'app_start') AS app_name,
       min(event_at) FILTER (event_type = 'app_start') AS started_at,
       max(event_at) FILTER (event_type = 'app_end') AS ended_at,
       count(*) FILTER (is_task) AS task_attempts,
       coalesce(sum(task_metrics.records_read) FILTER (is_task), 0)::BIGINT AS records_read,
       coalesce(sum(task_metrics.records_written) FILTER (is_task), 0)::BIGINT AS records_written,
       coalesce(sum(task_metrics.records_written) FILTER (is_task AND outcome = 'success'),
                0)::BIGINT AS records_written_ok
FROM (SELECT DISTINCT *, event_type = 'task_end' AS is_task FROM run_events)
GROUP BY run_id
"""

DAILY_RUN_HEALTH = f"""
SELECT app_name, {to_utc("started_at")}::DATE AS run_day, count(*) AS runs,
       count(*) - count(ended_at) AS unfinished_runs,
       count(*) FILTER (run.records_written_ok = 0) AS empty_runs,
       sum(run.records_written_ok)::BIGINT AS records_written_ok,
       (sum(records_written) - sum(run.records_written_ok))::BIGINT AS wasted_records,
       max(date_diff('second', {to_utc("started_at")}, {to_utc("ended_at")})) AS longest_run_seconds
FROM ({RUN_TOTALS}) run
GROUP BY app_name, run_day
"""
