SELECT dag_id, task_id, step_ts, count(*) AS entries
FROM {{entries_at_quarter_hours}}
WHERE job = 'airflow' AND log_level = 'ERROR'
GROUP BY ALL
