SELECT road_id, count(recorded_at) AS readings, max(recorded_at) AS latest_at, max(gap) // 1000000 AS longest_gap_s,
       coalesce(latest_at < TIMESTAMPTZ '2025-04-13 23:40:00+00', true) AS is_stale
FROM roads LEFT JOIN (
    SELECT road_id, recorded_at,
           epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER (PARTITION BY road_id ORDER BY recorded_at)) AS gap
    FROM traffic_data
) USING (road_id)
GROUP BY road_id
