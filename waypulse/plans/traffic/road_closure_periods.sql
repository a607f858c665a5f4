WITH ordered AS (
    SELECT *, count(*) FILTER (NOT road_closure) OVER spot AS open_before, lead(recorded_at) OVER spot AS next_at
    FROM traffic_data
    WHERE road_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND road_closure IS NOT NULL
    WINDOW spot AS (PARTITION BY road_id, latitude, longitude ORDER BY recorded_at, traffic_id)
)
SELECT first(traffic_id ORDER BY recorded_at, traffic_id) AS first_traffic_id, road_id, latitude, longitude,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS readings,
       last(next_at ORDER BY recorded_at, traffic_id) AS reopened_at
FROM ordered
WHERE road_closure
GROUP BY road_id, latitude, longitude, open_before
