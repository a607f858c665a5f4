WITH streams AS (
    SELECT payload_id, received_at, unnest(try_cast(body AS JSON) -> '$.streams[*]') AS element
    FROM log_payloads
    WHERE kind = 'push'
), pairs AS (
    SELECT payload_id, received_at, unnest(element -> '$.values[*]') AS pair,
           list_sort(map_entries(try_cast(element -> '$.stream' AS MAP(VARCHAR, VARCHAR)))) AS labels
    FROM streams
)
SELECT payload_id, received_at,
       coalesce(array_to_string([l.key || '=' || l.value FOR l IN labels IF l.value <> ''], ','), '') AS label_set,
       if(regexp_full_match(pair ->> '$[0]', '[0-9]+'), try_cast(pair ->> '$[0]' AS BIGINT), NULL) AS ts_ns,
       pair ->> '$[1]' AS line
FROM pairs
WHERE ts_ns IS NOT NULL AND line IS NOT NULL
