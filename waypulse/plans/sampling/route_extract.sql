SELECT road_id, status, if(has_leg, len(points), NULL)::INT AS point_count, if(has_leg, length_m, NULL) AS length_m,
       if(has_leg, interval_m, NULL) AS interval_m
FROM (SELECT *, status IN ('ok', 'no_points') AS has_leg FROM {{route_legs}})
