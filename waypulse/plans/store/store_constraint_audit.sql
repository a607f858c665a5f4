WITH counts AS (
    SELECT 'roads' AS table_name,
           count(*) - count(road_name) AS road_name_missing,
           count(*) - count(start_lat) AS start_lat_missing, count(*) - count(start_lon) AS start_lon_missing,
           count(*) - count(end_lat) AS end_lat_missing, count(*) - count(end_lon) AS end_lon_missing,
           count(*) FILTER (length(road_name) > 255) AS road_name_too_long,
           count(road_name) - count(DISTINCT road_name) AS duplicate_key
    FROM roads
    UNION ALL BY NAME
    SELECT 'weather_data' AS table_name, count(*) - count(recorded_at) AS recorded_at_missing,
           count(*) FILTER (length(weather_conditions) > 50) AS weather_conditions_too_long,
           count(key) - count(DISTINCT key) AS duplicate_key
    FROM (SELECT *, latitude || '/' || longitude || '/' || epoch_us(recorded_at) AS key FROM weather_data)
    UNION ALL BY NAME
    SELECT 'traffic_data' AS table_name, count(*) - count(recorded_at) AS recorded_at_missing,
           count(*) FILTER (length(traffic_condition) > 50) AS traffic_condition_too_long,
           count(key) - count(DISTINCT key) AS duplicate_key
    FROM (SELECT *, road_id || '/' || epoch_us(recorded_at) AS key FROM traffic_data)
)
SELECT * FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
