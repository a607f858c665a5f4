SELECT call_id, type AS element_type, id AS element_id, run_id, lat, lon,
       if(len(nodes) = 0, '', array_to_string(nodes, ',')) AS node_ids,
       tags ->> 'highway' AS highway, tags ->> 'name' AS name, tags ->> 'ref' AS ref
FROM {{map_answer_elements}}
WHERE type IN ('node', 'way') AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id, type, id ORDER BY position DESC) = 1
