WITH retired AS (SELECT road_id FROM roads WHERE created_at < TIMESTAMPTZ '2025-01-15 00:00:00+00')
SELECT 'roads' AS table_name, road_id::VARCHAR AS row_id, road_id FROM roads ANTI JOIN retired USING (road_id)
UNION ALL
SELECT 'traffic_data', traffic_id::VARCHAR, road_id FROM traffic_data ANTI JOIN retired USING (road_id)
UNION ALL
SELECT 'weather_data', weather_id, NULL FROM weather_data
