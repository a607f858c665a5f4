WITH plans AS (
    SELECT road_id, count(*) AS points FROM {{route_thinning}} GROUP BY road_id
), samples AS (
    SELECT poll_id, count(*) AS points, count(weather_conditions) AS with_weather
    FROM {{traffic_sampling_job}}
    GROUP BY poll_id
), counted AS (
    SELECT poll_id, road_id, status, coalesce(plans.points, 0) AS planned, coalesce(samples.points, 0) AS sampled,
           coalesce(with_weather, 0) > 0 AS has_weather
    FROM {{poll_road_lookup}} LEFT JOIN plans USING (road_id) LEFT JOIN samples USING (poll_id)
)
SELECT poll_id, road_id,
       CASE WHEN status <> 'ok' THEN status WHEN planned = 0 THEN 'no_route' WHEN sampled = 0 THEN 'no_samples'
            WHEN sampled < planned THEN 'incomplete' ELSE 'complete' END AS outcome,
       planned, sampled, has_weather
FROM counted
