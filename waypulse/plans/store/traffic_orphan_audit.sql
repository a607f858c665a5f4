SELECT traffic_id, 'road_id' AS column_name, road_id::VARCHAR AS missing_value, recorded_at
FROM traffic_data
WHERE road_id IS NOT NULL AND road_id NOT IN (SELECT road_id FROM roads)
UNION ALL
SELECT traffic_id, 'weather_id', weather_id, recorded_at
FROM traffic_data
WHERE weather_id IS NOT NULL AND weather_id NOT IN (SELECT weather_id FROM weather_data)
