SELECT traffic_id, road_id, road_name, recorded_at, current_speed, traffic_condition,
       row_number() OVER (ORDER BY recorded_at, traffic_id)::INT AS chart_position
FROM (SELECT * FROM traffic_data ORDER BY traffic_id LIMIT 100)
