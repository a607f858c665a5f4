SELECT coalesce(nullif(lower(trim(weather_conditions, E' \t\n\r\f' || chr(11))), ''), 'unknown') AS weather,
       traffic_condition, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY weather) AS share,
       avg(current_speed) AS mean_speed, avg(humidity) AS mean_humidity
FROM traffic_data LEFT JOIN weather_data USING (weather_id)
WHERE traffic_condition IS NOT NULL
GROUP BY weather, traffic_condition
