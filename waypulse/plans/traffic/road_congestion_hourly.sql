SELECT road_id, to_timestamp(epoch_us(recorded_at) // 3600000000 * 3600) AS hour_ts, count(*) AS readings,
       count(*) FILTER (traffic_condition IN ('Heavy', 'Severe')) AS congested,
       count(*) FILTER (road_closure) AS closed,
       avg(current_speed) AS mean_speed,
       sum(current_speed) FILTER (free_flow_speed > 0)
           / sum(free_flow_speed) FILTER (free_flow_speed > 0 AND current_speed IS NOT NULL) AS speed_ratio,
       sum(current_travel_time::BIGINT - free_flow_travel_time)::BIGINT AS delay_s
FROM traffic_data
WHERE road_id IS NOT NULL
GROUP BY road_id, hour_ts
