SELECT road_name, start_lat, start_lon, end_lat, end_lon, created_at, false AS is_new FROM roads
UNION ALL
SELECT road_name, start_lat, start_lon, end_lat, end_lon, sent_at, true
FROM {{road_message_validation}} JOIN topic_messages USING (message_id)
WHERE status = 'ok' AND road_name NOT IN (SELECT road_name FROM roads)
QUALIFY row_number() OVER (PARTITION BY road_name ORDER BY message_id, item_no) = 1
