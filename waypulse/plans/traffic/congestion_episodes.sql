WITH readings AS (
    SELECT *, traffic_condition IN ('Heavy', 'Severe') AS congested,
           lag(congested) OVER spot AND lag(recorded_at) OVER spot >= recorded_at - INTERVAL 20 MINUTES AS continues
    FROM traffic_data
    WHERE road_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND traffic_condition IS NOT NULL
    WINDOW spot AS (PARTITION BY road_id, latitude, longitude ORDER BY recorded_at, traffic_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true)
                  OVER (PARTITION BY road_id, latitude, longitude ORDER BY recorded_at, traffic_id) AS episode
    FROM readings
    WHERE congested
)
SELECT first(traffic_id ORDER BY recorded_at, traffic_id) AS first_traffic_id, road_id, latitude, longitude,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS readings,
       count(*) FILTER (traffic_condition = 'Severe') AS severe, min(current_speed) AS min_speed
FROM numbered
GROUP BY road_id, latitude, longitude, episode
