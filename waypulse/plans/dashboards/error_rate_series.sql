WITH entries AS (
    SELECT * FROM {{labelled_entries}} WHERE '' NOT IN (job, component, stage)
), grid AS (
    SELECT *, TIMESTAMPTZ '2025-04-13 18:00:00+00' + to_minutes(unnest(range(361))) AS step_ts
    FROM (SELECT DISTINCT job, component, stage FROM entries)
), counts AS (
    SELECT job, component, stage, step_ts,
           count(*) FILTER (is_inside AND level IN ('ERROR', 'CRITICAL')) AS errors,
           count(*) FILTER (is_inside AND level <> '') AS total
    FROM (
        SELECT *, ts > step_ts - INTERVAL 6 HOURS AND ts <= step_ts AS is_inside
        FROM grid JOIN entries USING (job, component, stage)
    )
    GROUP BY ALL
)
SELECT job, component, stage,
       unnest(['logs of critical/Error', 'Total Logs', 'Percentage of critical/Error']) AS log_type, step_ts,
       unnest([errors, total, if(total = 0, 0, 100 * errors / total)]) AS value
FROM counts
