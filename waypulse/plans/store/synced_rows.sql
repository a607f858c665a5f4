WITH offered_roads AS (
    SELECT 0 AS turn, db_road_id AS id, road_name, start_lat, start_lon, created_at FROM database_roads
    UNION ALL SELECT 1, road_id, road_name, start_lat, start_lon, created_at FROM roads
), weather AS (
    SELECT *, if(latitude + longitude IS NULL, weather_id,
                 min(weather_id) OVER (PARTITION BY latitude, longitude, recorded_at)) AS winner
    FROM weather_data WHERE coalesce(length(weather_conditions), 0) <= 50
)
SELECT 'roads' AS table_name, road_name AS row_key, road_name, NULL::VARCHAR AS weather_id,
       start_lat AS latitude, start_lon AS longitude, created_at AS stamped_at
FROM offered_roads WHERE length(road_name) <= 255
QUALIFY row_number() OVER (PARTITION BY road_name ORDER BY turn, id) = 1
UNION ALL
SELECT 'weather_data', weather_id, NULL, weather_id, latitude, longitude, recorded_at
FROM weather WHERE weather_id = winner
UNION ALL
SELECT 'traffic_data', traffic_id::VARCHAR, roads.road_name, winner, reading.latitude, reading.longitude,
       reading.recorded_at
FROM traffic_data AS reading LEFT JOIN roads USING (road_id) LEFT JOIN weather USING (weather_id)
WHERE coalesce(length(traffic_condition), 0) <= 50 AND (road_id IS NULL OR length(roads.road_name) <= 255)
QUALIFY road_id IS NULL OR row_number() OVER (PARTITION BY roads.road_name, reading.recorded_at ORDER BY traffic_id) = 1
