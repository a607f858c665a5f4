SELECT job, component, stage, count(*) FILTER (is_shown AND level IN ('ERROR', 'CRITICAL')) AS errors,
       count(*) FILTER (is_shown AND level <> '') AS total, if(total = 0, 0, 100 * errors / total) AS pct
FROM (
    SELECT *, ts > TIMESTAMPTZ '2025-04-13 18:00:00+00' AND ts <= TIMESTAMPTZ '2025-04-14 00:00:00+00' AS is_shown
    FROM {{labelled_entries}}
)
WHERE '' NOT IN (job, component, stage)
GROUP BY job, component, stage
