WITH counts AS {{activity_by_stage}}
SELECT * FROM counts
WHERE stage <> '' AND step_ts BETWEEN TIMESTAMPTZ '2025-04-13 18:00:00+00' AND TIMESTAMPTZ '2025-04-14 00:00:00+00'
UNION ALL
SELECT job, component, '', TIMESTAMPTZ '2025-04-13 18:00:00+00' + to_minutes(unnest(range(361))), 0
FROM (SELECT DISTINCT job, component FROM counts)
