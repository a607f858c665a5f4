SELECT road_name, run_id, start_lat, start_lon, end_lat, end_lon, count(*) OVER (PARTITION BY road_name) AS runs
FROM {{road_discovery_job}} JOIN discovery_runs USING (run_id)
WHERE length(road_name) <= 255 AND road_name NOT IN (SELECT road_name FROM roads)
QUALIFY row_number() OVER (PARTITION BY road_name ORDER BY requested_at, run_id) = 1
