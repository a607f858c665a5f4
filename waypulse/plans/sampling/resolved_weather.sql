WITH offered AS (
    SELECT * FROM {{traffic_sampling_job}} WHERE coalesce(length(weather_conditions), 0) <= 50
)
SELECT latitude, longitude, recorded_at, weather_conditions, temperature, humidity, weather_id IS NULL AS is_new
FROM (
    SELECT * FROM offered
    UNION ALL BY NAME
    SELECT * FROM weather_data SEMI JOIN offered USING (latitude, longitude, recorded_at)
)
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, recorded_at ORDER BY weather_id NULLS LAST, poll_id) = 1
