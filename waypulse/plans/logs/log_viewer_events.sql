SELECT payload_id, stream_no, entry_no, log_id, coalesce(raw_log ->> '$.level', 'UNKNOWN') AS level,
       if(json_type(event, '$.user_id') LIKE '%BIGINT', try_cast(event ->> 'user_id' AS BIGINT), NULL) AS user_id,
       if(json_type(event, '$.product_id') LIKE '%BIGINT', try_cast(event ->> 'product_id' AS BIGINT), NULL)
           AS product_id,
       if(json_type(event, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (event ->> 'amount')::DOUBLE, NULL)
           AS amount,
       coalesce(event ->> 'status', 'N/A') AS status, coalesce(event ->> 'random_string', 'N/A') AS random_string
FROM (SELECT *, try_cast(pieces[-1] AS JSON) AS event FROM {{viewer_message_pieces}})
WHERE job = 'event_feed' AND json_type(event) = 'OBJECT'
