SELECT job, component, stage, step_ts, count(*) AS entries
FROM {{entries_at_minute_steps}}
WHERE '' NOT IN (job, component)
GROUP BY ALL
