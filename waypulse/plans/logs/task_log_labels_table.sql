SELECT entry_id, ts, nullif(labels['dag_id'], '') AS dag_id, nullif(labels['task_id'], '') AS task_id,
       nullif(labels['log_level'], '') AS log_level, line
FROM log_entries
WHERE labels['job'] = 'airflow'
