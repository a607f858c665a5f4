WITH plane AS (
    SELECT run_id, way_id, radius_m, 111195 * cos(radians(lat)) AS east,
           ((a_lon - lon + 540) % 360 - 180) * east AS x, (a_lat - lat) * 111195 AS y,
           ((b_lon - a_lon + 540) % 360 - 180) * east AS dx, (b_lat - a_lat) * 111195 AS dy
    FROM {{coordinate_validation}}
    JOIN {{road_segments}}
      ON greatest(a_lat, b_lat) >= lat - radius_m / 111000 AND least(a_lat, b_lat) <= lat + radius_m / 111000
), nearest AS (
    SELECT *, if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS along
    FROM plane
)
SELECT run_id, way_id, min(sqrt((x + along * dx) ^ 2 + (y + along * dy) ^ 2)) AS distance_m
FROM nearest
GROUP BY run_id, way_id, radius_m
HAVING distance_m <= radius_m
