"""DuckDB SQL for the final results of :mod:`loadbay.queries.streams` with no batch equivalent."""

from loadbay.queries.history_sql import RUN_TOTALS
from loadbay.queries.sql_fragments import (
    GRADE_CAST_FAILED,
    HIRE_COLUMNS,
    SALARY_CAST_FAILED,
    VALID_HIRES,
    VALIDATED_HIRES,
    to_utc,
)

ALL_VALID_HIRES = f"SELECT {HIRE_COLUMNS} FROM {VALID_HIRES}"

LATEST_HIRES = f"""
SELECT {HIRE_COLUMNS}, landed_at, line_id FROM {VALID_HIRES}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
"""

DAILY_CAST_LOSSES = f"""
SELECT {to_utc("updated_at")}::DATE AS change_day, source_system, count(*) AS row_count,
       count(*) FILTER ({GRADE_CAST_FAILED}) AS grade_lost, count(*) FILTER ({SALARY_CAST_FAILED}) AS salary_lost
FROM staff_extract
GROUP BY ALL
"""

RUN_COUNTERS = f"""
SELECT run_id, task_attempts, records_read, records_written, ended_at IS NOT NULL AS finished,
       last_event_at
FROM ({RUN_TOTALS})
JOIN (SELECT run_id, max(event_at) AS last_event_at FROM run_events GROUP BY run_id) USING (run_id)
"""

# Omits records_written, which depends on how the input is batched.
STREAM_TOTALS = f"""
SELECT 'hires' AS stream_name, count(*) AS records_read, count(reason) AS records_quarantined,
       count(DISTINCT id) FILTER (reason IS NULL) AS target_rows
FROM {VALIDATED_HIRES}
UNION ALL SELECT 'staff', count(*), 0, count(*) FROM staff_extract
UNION ALL SELECT 'runs', count(*), 0, count(DISTINCT run_id) FROM run_events
"""
