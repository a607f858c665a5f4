WITH daily AS (
    SELECT make_timestamp(epoch_us(recorded_at))::DATE AS day, road_id, roads.road_name, count(*) AS readings,
           sum(current_travel_time::BIGINT - free_flow_travel_time) / count(*) AS mean_delay_s
    FROM traffic_data JOIN roads USING (road_id)
    WHERE current_travel_time IS NOT NULL AND free_flow_travel_time IS NOT NULL
    GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY mean_delay_s DESC, road_id)::INT AS place, * EXCLUDE (day)
FROM daily
QUALIFY place <= 10
