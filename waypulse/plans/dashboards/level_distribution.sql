SELECT *, 100 * entries / sum(entries) OVER (PARTITION BY job, component, stage) AS pct
FROM (
    SELECT job, component, stage, level, step_ts AS last_step_ts, count(*) AS entries
    FROM {{entries_at_minute_steps}}
    WHERE '' NOT IN (job, component, stage) AND step_ts <= TIMESTAMPTZ '2025-04-14 00:00:00+00'
    GROUP BY job, component, stage, level, step_ts
    QUALIFY step_ts = max(step_ts) OVER (PARTITION BY job, component, stage, level)
)
