WITH listed AS (
    SELECT way_id, unnest(nodes) AS a_node, unnest(nodes[2:]) AS b_node
    FROM map_ways
    WHERE map_contains(tags, 'highway')
)
SELECT listed.*, a.lat AS a_lat, a.lon AS a_lon, b.lat AS b_lat, b.lon AS b_lon
FROM listed JOIN map_nodes a ON a.node_id = a_node JOIN map_nodes b ON b.node_id = b_node
