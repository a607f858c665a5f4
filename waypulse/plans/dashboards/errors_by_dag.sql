SELECT dag_id, step_ts, count(*) AS entries
FROM {{entries_at_minute_steps}}
WHERE job = 'airflow' AND log_level = 'ERROR'
GROUP BY ALL
