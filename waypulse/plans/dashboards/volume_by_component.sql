SELECT component, step_ts, count(*) AS entries
FROM {{entries_at_minute_steps}}
WHERE regexp_full_match(job, '.+_ingest')
GROUP BY ALL
