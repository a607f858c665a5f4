SELECT road_name, min(road_id) AS stored_road_id, count(message_id) AS incoming, min(message_id) AS first_message_id,
       count(DISTINCT (start_lat, start_lon, end_lat, end_lon)) AS variants
FROM (SELECT * FROM {{road_message_validation}} WHERE status = 'ok' UNION ALL BY NAME SELECT * FROM roads)
GROUP BY road_name
HAVING count(*) > 1
