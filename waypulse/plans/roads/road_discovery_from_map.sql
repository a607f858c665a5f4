SELECT run_id, road_name, count(*) AS ways,
       min((e.start_lat, e.start_lon))[1] AS start_lat, min((e.start_lat, e.start_lon))[2] AS start_lon,
       max((e.end_lat, e.end_lon))[1] AS end_lat, max((e.end_lat, e.end_lon))[2] AS end_lon
FROM {{ways_within_radius}}
JOIN {{named_way_endpoints}} e USING (way_id)
GROUP BY run_id, road_name
