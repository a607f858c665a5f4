WITH answers AS (
    SELECT road_id, call_id, try_cast(body AS JSON) -> '$.routes[0].legs[0]' AS leg, leg -> '$.points[*]' AS points
    FROM provider_responses
    WHERE kind = 'route' AND status = 200
    QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY fetched_at DESC, call_id DESC) = 1
)
SELECT road_id, points, coalesce(try_cast(leg ->> '$.summary.lengthInMeters' AS BIGINT), 0) AS length_m,
       least(2000, greatest(250, length_m / 10)) AS interval_m,
       CASE WHEN call_id IS NULL THEN 'no_answer'
            WHEN json_type(leg) IS DISTINCT FROM 'OBJECT' THEN 'no_route'
            WHEN len(points) > len(list_filter(points, lambda p:
                json_type(p, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                AND json_type(p, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))) THEN 'no_route'
            WHEN len(points) = 0 THEN 'no_points'
            ELSE 'ok' END AS status
FROM roads LEFT JOIN answers USING (road_id)
