WITH covered AS (
    SELECT traffic_id, t.latitude AS lat, t.longitude AS lon, road_closure,
           coalesce(nullif(lower(trim(weather_conditions, E' \t\n\r\f' || chr(11))), ''), 'unknown') AS weather,
           if(road_closure, 0.05, least(1, greatest(0.05, current_speed / free_flow_speed))) AS ratio,
           avg(ratio) OVER (PARTITION BY weather) AS base_pace
    FROM traffic_data t LEFT JOIN weather_data USING (weather_id)
    WHERE abs(t.latitude) <= 90 AND abs(t.longitude) <= 180 AND current_speed IS NOT NULL AND free_flow_speed > 0
), plane AS (
    SELECT traffic_id, way_id, 111195 * cos(radians(lat)) AS east,
           ((a_lon - lon + 540) % 360 - 180) * east AS x, (a_lat - lat) * 111195 AS y,
           ((b_lon - a_lon + 540) % 360 - 180) * east AS dx, (b_lat - a_lat) * 111195 AS dy,
           if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS along
    FROM covered JOIN {{road_segments}}
      ON greatest(a_lat, b_lat) >= lat - 0.001 AND least(a_lat, b_lat) <= lat + 0.001
), near AS (
    SELECT DISTINCT traffic_id, way_id FROM plane WHERE sqrt((x + along * dx) ^ 2 + (y + along * dy) ^ 2) <= 100
)
SELECT way_id, weather, count(*) AS readings, count(*) FILTER (road_closure) AS closures, avg(ratio) AS pace, base_pace
FROM near JOIN covered USING (traffic_id)
GROUP BY ALL
