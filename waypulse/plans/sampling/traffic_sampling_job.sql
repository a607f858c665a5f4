WITH decimals AS {{plain_decimals}}
SELECT polls.poll_id, points.point_idx, polls.road_id, road_name,
       round(lat.text::DECIMAL(38, 30), 6)::VARCHAR::DOUBLE AS latitude,
       round(lon.text::DECIMAL(38, 30), 6)::VARCHAR::DOUBLE AS longitude,
       current_speed, free_flow_speed, current_travel_time, free_flow_travel_time, road_closure,
       'https://maps.example.com/maps?q=' || lat.text || ',' || lon.text AS mapurl,
       weather_conditions, temperature, humidity, traffic_condition,
       sent_at + to_microseconds(points.point_idx) AS recorded_at
FROM {{poll_road_lookup}} polls
JOIN {{route_thinning}} points ON points.road_id = polls.road_id
JOIN {{flow_classification}} flow ON flow.poll_id = polls.poll_id AND flow.point_idx = points.point_idx
JOIN decimals lat ON lat.number = points.latitude
JOIN decimals lon ON lon.number = points.longitude
LEFT JOIN {{poll_weather}} weather ON weather.poll_id = polls.poll_id
WHERE polls.status = 'ok' AND flow.status = 'ok'
