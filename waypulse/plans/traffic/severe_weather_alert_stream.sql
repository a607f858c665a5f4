WITH exposed AS (
    SELECT road_id, t.recorded_at, current_speed,
           epoch_us(t.recorded_at) - lag(epoch_us(t.recorded_at)) OVER in_order > 3600000000 AS is_apart
    FROM traffic_data t JOIN weather_data USING (weather_id)
    WHERE road_id IS NOT NULL AND regexp_matches(lower(weather_conditions), 'thunder|heavy rain|snow|fog')
    WINDOW in_order AS (PARTITION BY road_id ORDER BY t.recorded_at)
)
SELECT road_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS readings,
       min(current_speed) AS min_speed
FROM (SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY road_id ORDER BY recorded_at) AS spell FROM exposed)
GROUP BY road_id, spell
