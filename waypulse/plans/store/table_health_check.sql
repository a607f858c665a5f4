SELECT *, coalesce(latest_at < TIMESTAMPTZ '2025-04-13 23:40:00+00', true) AS is_stale
FROM (
    SELECT 'roads' AS table_name, count(*) AS row_count, max(created_at) AS latest_at FROM roads
    UNION ALL
    SELECT 'traffic_data', count(*), max(recorded_at) FROM traffic_data
)
