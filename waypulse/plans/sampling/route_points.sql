SELECT road_id, interval_m, (position - 1)::INT AS point_idx,
       (point ->> 'latitude')::DOUBLE AS latitude, (point ->> 'longitude')::DOUBLE AS longitude,
       6378137 / sqrt(1 - 6.6943799901413165e-3 * sin(radians(latitude)) ^ 2) AS normal,
       [normal * cos(radians(latitude)) * cos(radians(longitude)),
        normal * cos(radians(latitude)) * sin(radians(longitude)),
        normal * (1 - 6.6943799901413165e-3) * sin(radians(latitude))] AS xyz
FROM (
    SELECT road_id, interval_m, unnest(points) AS point, generate_subscripts(points, 1) AS position
    FROM {{route_legs}}
    WHERE status = 'ok'
)
