SELECT traffic_id, road_id, recorded_at, current_speed, median(current_speed) OVER alike AS usual_speed,
       count(*) OVER alike AS group_size
FROM traffic_data
WHERE road_id IS NOT NULL AND current_speed IS NOT NULL
WINDOW alike AS (PARTITION BY road_id, hour(make_timestamp(epoch_us(recorded_at))))
QUALIFY group_size >= 10 AND current_speed < usual_speed / 2
