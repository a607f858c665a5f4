SELECT job, component, stage, step_ts, count(*) AS entries
FROM {{entries_at_minute_steps}}
WHERE '' NOT IN (job, component, stage) AND regexp_matches(line, 'error|critical', 'i')
GROUP BY ALL
