WITH answers AS (
    SELECT DISTINCT call_id, run_id, json_extract(try_cast(body AS JSON), '$.elements[*]') AS elements
    FROM provider_responses
    WHERE kind = 'map' AND status = 200
)
SELECT call_id, run_id, position, e ->> 'type' AS type, try_cast(e ->> 'id' AS BIGINT) AS id,
       try_cast(e ->> 'lat' AS DOUBLE) AS lat, try_cast(e ->> 'lon' AS DOUBLE) AS lon,
       try_cast(e -> 'nodes' AS BIGINT[]) AS nodes, e -> 'tags' AS tags
FROM (SELECT call_id, run_id, unnest(elements) AS e, generate_subscripts(elements, 1) AS position FROM answers)
