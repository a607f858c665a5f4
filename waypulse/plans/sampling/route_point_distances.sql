WITH points AS {{route_points}}, steps AS (
    SELECT b.road_id, b.point_idx, 12742017.6 * asin(list_distance(a.xyz, b.xyz) / 12742017.6) AS distance_m
    FROM points a JOIN points b ON b.road_id = a.road_id AND b.point_idx = a.point_idx + 1
)
SELECT *, sum(distance_m) OVER (PARTITION BY road_id ORDER BY point_idx) AS along_m FROM steps
