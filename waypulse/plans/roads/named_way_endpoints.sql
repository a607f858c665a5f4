SELECT way_id, coalesce(nullif(tags['name'], ''), 'Highway ' || nullif(tags['ref'], '')) AS road_name,
       a.lat AS start_lat, a.lon AS start_lon, b.lat AS end_lat, b.lon AS end_lon
FROM map_ways
JOIN map_nodes a ON a.node_id = nodes[1]
JOIN map_nodes b ON b.node_id = nodes[-1]
WHERE map_contains(tags, 'highway') AND road_name IS NOT NULL
