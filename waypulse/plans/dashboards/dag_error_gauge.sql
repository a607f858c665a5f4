SELECT *, CASE WHEN entries >= 100 THEN 'red' WHEN entries >= 10 THEN 'orange' ELSE 'green' END AS band
FROM (
    SELECT dag_id, sum(entries)::BIGINT AS entries
    FROM {{errors_by_dag}}
    WHERE step_ts BETWEEN TIMESTAMPTZ '2025-04-13 18:00:00+00' AND TIMESTAMPTZ '2025-04-14 00:00:00+00'
    GROUP BY dag_id
)
