WITH RECURSIVE points AS MATERIALIZED {{route_points}}, kept AS (
    SELECT road_id, point_idx, 1 AS sample_no FROM points WHERE point_idx = 0
    UNION ALL
    SELECT kept.road_id, min(later.point_idx), sample_no + 1
    FROM kept
    JOIN points here USING (road_id, point_idx)
    JOIN points later ON later.road_id = kept.road_id AND later.point_idx > kept.point_idx
    WHERE 12742017.6 * asin(least(1, list_distance(here.xyz, later.xyz) / 12742017.6)) >= here.interval_m
    GROUP BY kept.road_id, sample_no
)
SELECT road_id, point_idx, sample_no, latitude, longitude, interval_m FROM kept JOIN points USING (road_id, point_idx)
