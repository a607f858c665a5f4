SELECT label_set, step_ts, count(*) AS entries
FROM {{entries_at_minute_steps}}
WHERE regexp_full_match(job, '.+_ingest') AND '' NOT IN (component, stage) AND regexp_matches(line, 'ERROR|CRITICAL')
GROUP BY ALL
