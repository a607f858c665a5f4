SELECT road_id, roads.road_name, count(*) AS closed_readings,
       count(DISTINCT make_timestamp(epoch_us(recorded_at))::DATE) AS closed_days,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM traffic_data JOIN roads USING (road_id)
WHERE road_closure
GROUP BY road_id, roads.road_name
