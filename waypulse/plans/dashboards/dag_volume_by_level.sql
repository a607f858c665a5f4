SELECT *, (sum(entries) OVER (PARTITION BY dag_id, log_level))::BIGINT AS series_total,
       if(series_total >= 1000, 'red', 'green') AS band
FROM (
    SELECT dag_id, log_level, step_ts, count(*) AS entries
    FROM {{entries_at_quarter_hours}}
    WHERE job = 'airflow'
    GROUP BY ALL
)
