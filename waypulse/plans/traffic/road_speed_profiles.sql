SELECT road_id, coalesce(avg(ratio) FILTER (hour >= 22 OR hour <= 5), avg(ratio)) AS night,
       coalesce(avg(ratio) FILTER (hour BETWEEN 6 AND 10), avg(ratio)) AS morning,
       coalesce(avg(ratio) FILTER (hour BETWEEN 11 AND 15), avg(ratio)) AS midday,
       coalesce(avg(ratio) FILTER (hour BETWEEN 16 AND 21), avg(ratio)) AS evening
FROM (
    SELECT road_id, hour(make_timestamp(epoch_us(recorded_at))) AS hour,
           least(1, greatest(0, current_speed / free_flow_speed)) AS ratio
    FROM traffic_data
    WHERE road_id IS NOT NULL AND current_speed IS NOT NULL AND free_flow_speed > 0
)
GROUP BY road_id
