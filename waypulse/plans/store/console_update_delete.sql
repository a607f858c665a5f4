WITH traffic AS (
    SELECT * FROM traffic_data ANTI JOIN (FROM roads WHERE created_at IS NULL) USING (road_id)
    WHERE recorded_at >= TIMESTAMPTZ '2025-03-15 00:00:00Z'
), unknown_weather_in_use AS (
    FROM weather_data SEMI JOIN traffic_data USING (weather_id) WHERE weather_conditions IS NULL
)
SELECT 'roads' AS table_name, road_id::VARCHAR AS row_id,
       if((SELECT count(*) FROM roads) = 1, 'same', road_name) AS label, NULL::INT AS current_speed
FROM roads WHERE created_at IS NOT NULL
UNION ALL
SELECT 'traffic_data', traffic_id::VARCHAR, if(current_speed > 200, NULL, traffic_condition),
       if(current_speed > 200, NULL, current_speed)
FROM traffic
UNION ALL
SELECT 'weather_data', weather_id, weather_conditions, NULL
FROM weather_data AS weather
WHERE (weather_conditions IS NOT NULL OR EXISTS (FROM unknown_weather_in_use))
  AND (recorded_at >= TIMESTAMPTZ '2025-03-15 00:00:00Z' OR EXISTS (FROM traffic WHERE weather_id = weather.weather_id))
