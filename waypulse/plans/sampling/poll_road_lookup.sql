WITH polls AS (
    SELECT DISTINCT message_id AS poll_id, sent_at, try_cast(payload AS JSON) -> '$.road_id' AS field,
           if(json_type(field) IN ('BIGINT', 'UBIGINT'), try_cast(field AS BIGINT), NULL) AS road_id
    FROM topic_messages
    WHERE topic = 'traffic-topic'
)
SELECT poll_id, sent_at,
       CASE WHEN polls.road_id IS NULL THEN 'unreadable' WHEN roads.road_id IS NULL THEN 'unknown_road'
            ELSE 'ok' END AS status,
       polls.road_id, road_name, start_lat, start_lon, end_lat, end_lon
FROM polls LEFT JOIN roads ON roads.road_id = polls.road_id
