SELECT *, 100 * entries / sum(entries) OVER (PARTITION BY job, component) AS pct
FROM (
    SELECT job, component, stage, max(step_ts) AS last_step_ts, arg_max(entries, step_ts) AS entries
    FROM {{activity_by_stage}}
    WHERE step_ts <= TIMESTAMPTZ '2025-04-14 00:00:00+00'
    GROUP BY job, component, stage
)
