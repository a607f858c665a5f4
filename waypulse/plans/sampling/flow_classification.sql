WITH earliest AS (
    SELECT poll_id, point_idx, status AS http_status, try_cast(body AS JSON) -> '$.flowSegmentData' AS flow,
           list_transform(
               json_extract(flow, ['$.currentSpeed', '$.freeFlowSpeed', '$.currentTravelTime', '$.freeFlowTravelTime']),
               lambda v: if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v AS INT), NULL)) AS numbers
    FROM provider_responses
    WHERE kind = 'flow' AND poll_id IS NOT NULL AND point_idx IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, point_idx ORDER BY fetched_at, call_id) = 1
), checked AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed_call'
                   WHEN numbers[1] IS NULL OR numbers[2] IS NULL THEN 'no_speed' ELSE 'ok' END AS status,
           if(status = 'ok', numbers, NULL) AS n
    FROM earliest
)
SELECT poll_id, point_idx, status, n[1] AS current_speed, n[2] AS free_flow_speed, n[3] AS current_travel_time,
       n[4] AS free_flow_travel_time,
       if(status = 'ok', (flow -> '$.roadClosure')::VARCHAR IS NOT DISTINCT FROM 'true', NULL) AS road_closure,
       CASE WHEN n[1] >= n[2] THEN 'Free Flow' WHEN n[1] >= 0.5 * n[2] THEN 'Moderate'
            WHEN n[1] >= 0.3 * n[2] THEN 'Heavy' WHEN status = 'ok' THEN 'Severe' END AS traffic_condition
FROM checked
