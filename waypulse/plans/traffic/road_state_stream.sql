SELECT road_id, t.latitude, t.longitude, traffic_id, t.recorded_at, current_speed, traffic_condition, road_closure,
       weather_conditions, count(*) OVER spot AS readings
FROM traffic_data t LEFT JOIN weather_data USING (weather_id)
WHERE road_id IS NOT NULL AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL
WINDOW spot AS (PARTITION BY road_id, t.latitude, t.longitude)
QUALIFY row_number() OVER (spot ORDER BY t.recorded_at DESC, traffic_id DESC) = 1
