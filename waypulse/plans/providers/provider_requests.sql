WITH decimals AS {{plain_decimals}}, points AS {{route_thinning}}, requests AS (
    SELECT 'map' AS kind, run_id AS key_id, 0 AS point_idx, [radius_m, lat, lon] AS numbers
    FROM {{coordinate_validation}}
    WHERE status = 'valid'
    UNION ALL SELECT 'route', road_id, 0, [start_lat, start_lon, end_lat, end_lon] FROM roads
    UNION ALL SELECT 'flow', road_id, point_idx, [latitude, longitude] FROM points
    UNION ALL SELECT 'weather', road_id, 0, [latitude, longitude] FROM points WHERE sample_no = 1
), spelled AS (
    SELECT kind, key_id, point_idx, list(text ORDER BY position) AS t
    FROM (SELECT *, unnest(numbers) AS number, generate_subscripts(numbers, 1) AS position FROM requests)
    JOIN decimals USING (number)
    GROUP BY kind, key_id, point_idx
)
SELECT kind, key_id, point_idx,
       CASE kind WHEN 'map' THEN format('way(around:{}, {}, {}) ["highway"]', t[1], t[2], t[3])
                 WHEN 'route' THEN format('{},{}:{},{}', t[1], t[2], t[3], t[4])
                 ELSE format('{},{}', t[1], t[2]) END AS request
FROM spelled
