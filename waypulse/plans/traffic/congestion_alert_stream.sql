SELECT road_id, to_timestamp(epoch_us(recorded_at) // 900000000 * 900) AS window_ts, roads.road_name,
       count(*) AS readings, count(*) FILTER (traffic_condition = 'Severe' OR road_closure) AS bad,
       min(current_speed) AS min_speed
FROM traffic_data JOIN roads USING (road_id)
GROUP BY road_id, window_ts, roads.road_name
HAVING readings >= 3 AND bad > readings / 2
