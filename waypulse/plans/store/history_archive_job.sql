SELECT make_timestamp(epoch_us(t.recorded_at))::DATE AS day, count(*) AS readings, count(w.weather_id) AS with_weather,
       count(DISTINCT road_id) AS roads, min(t.recorded_at) AS first_at, max(t.recorded_at) AS last_at
FROM traffic_data t LEFT JOIN weather_data w ON w.weather_id = t.weather_id
GROUP BY day
