SELECT job, component, stage, step_ts, count(*) AS entries, count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors
FROM {{entries_at_minute_steps}}
WHERE '' NOT IN (job, component, stage) AND ts >= ingested_at - INTERVAL 168 HOURS
GROUP BY ALL
