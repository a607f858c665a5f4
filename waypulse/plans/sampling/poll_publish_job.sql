SELECT road_id, 'traffic-topic' AS topic, '{"road_id": ' || road_id || '}' AS payload,
       TIMESTAMPTZ '2025-04-14 00:00:00+00' AS sent_at
FROM roads
