WITH winners AS (
    SELECT * FROM {{traffic_sampling_job}} ANTI JOIN traffic_data USING (road_id, recorded_at)
    QUALIFY row_number() OVER (PARTITION BY road_id, recorded_at ORDER BY poll_id) = 1
)
SELECT t.* EXCLUDE (poll_id, point_idx, weather_conditions, temperature, humidity),
       w.weather_conditions, w.temperature, w.humidity
FROM winners t
LEFT JOIN {{resolved_weather}} w
  ON w.latitude = t.latitude AND w.longitude = t.longitude AND w.recorded_at = t.recorded_at
 AND coalesce(length(t.weather_conditions), 0) <= 50
