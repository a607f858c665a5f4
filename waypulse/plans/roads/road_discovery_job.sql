WITH newest AS (
    SELECT call_id
    FROM provider_responses
    WHERE kind = 'map' AND status = 200
      AND run_id IN (SELECT run_id FROM {{coordinate_validation}} WHERE status = 'valid')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, call_id DESC) = 1
), elements AS (
    SELECT * FROM {{map_answer_elements}} JOIN newest USING (call_id)
), nodes AS (
    SELECT * FROM elements WHERE type = 'node'
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY position DESC) = 1
), ways AS (
    SELECT w.run_id, (a.lat, a.lon) AS first_node, (b.lat, b.lon) AS last_node,
           coalesce(nullif(w.tags ->> 'name', ''), 'Highway ' || nullif(w.tags ->> 'ref', '')) AS road_name
    FROM elements w
    JOIN nodes a ON a.run_id = w.run_id AND a.id = w.nodes[1]
    JOIN nodes b ON b.run_id = w.run_id AND b.id = w.nodes[-1]
    WHERE w.type = 'way' AND json_exists(w.tags, '$.highway') AND a.lat + a.lon + b.lat + b.lon IS NOT NULL
)
SELECT run_id, road_name, min(first_node)[1] AS start_lat, min(first_node)[2] AS start_lon,
       max(last_node)[1] AS end_lat, max(last_node)[2] AS end_lon
FROM ways
WHERE road_name IS NOT NULL
GROUP BY run_id, road_name
