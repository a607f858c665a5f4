WITH entries AS (
    SELECT *, log_level IN ('ERROR', 'CRITICAL') AS is_error,
           max(attempt) OVER (PARTITION BY dag_id, run_id, task_id) AS last_attempt
    FROM {{task_log_ingest_stream}}
    WHERE dag_id IS NOT NULL
)
SELECT dag_id, run_id, task_id, count(DISTINCT attempt) AS attempts, count(*) AS line_count,
       count(*) FILTER (is_error) AS error_lines,
       count(*) FILTER (is_error AND attempt = last_attempt) AS last_attempt_errors,
       min(ts) AS first_ts, max(ts) AS last_ts,
       last(message ORDER BY attempt, file_path, line_no) FILTER (is_error) AS last_error
FROM entries
GROUP BY dag_id, run_id, task_id
