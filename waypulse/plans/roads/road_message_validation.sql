WITH messages AS (
    SELECT DISTINCT message_id, try_cast(payload AS JSON) AS document FROM topic_messages WHERE topic = 'road-topic'
), listed AS (
    SELECT message_id,
           CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN document -> '$[*]' END AS items
    FROM messages
), items AS (
    SELECT message_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM listed
    UNION ALL
    SELECT message_id, 0, NULL FROM listed WHERE items IS NULL
), checked AS (
    SELECT message_id, item_no,
           CASE WHEN item_no = 0 THEN 'unreadable'
                WHEN json_type(item, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'no_name'
                WHEN length(item ->> 'name') > 255 THEN 'name_too_long'
                WHEN len(list_filter(json_type(item, ['$.start_lat', '$.start_lon', '$.end_lat', '$.end_lon']),
                                     lambda t: t IN ('DOUBLE', 'BIGINT', 'UBIGINT'))) < 4 THEN 'no_coordinates'
                ELSE 'ok' END AS status,
           if(status = 'ok', item, NULL) AS road
    FROM items
)
SELECT message_id, item_no, status, road ->> 'name' AS road_name,
       (road ->> 'start_lat')::DOUBLE AS start_lat, (road ->> 'start_lon')::DOUBLE AS start_lon,
       (road ->> 'end_lat')::DOUBLE AS end_lat, (road ->> 'end_lon')::DOUBLE AS end_lon
FROM checked
