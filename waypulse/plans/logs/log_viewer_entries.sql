WITH answers AS (
    SELECT payload_id, job, try_cast(body AS JSON) -> '$.data.result[*]' AS result
    FROM log_payloads
    WHERE kind = 'query'
), streams AS (
    SELECT payload_id, job, generate_subscripts(result, 1)::INT AS stream_no, unnest(result) -> '$.values[*]' AS pairs
    FROM answers
)
SELECT payload_id, stream_no, entry_no, job, pair ->> '$[0]' AS log_id, pair ->> '$[1]' AS raw_log
FROM (SELECT * EXCLUDE (pairs), generate_subscripts(pairs, 1)::INT AS entry_no, unnest(pairs) AS pair FROM streams)
WHERE json_valid(raw_log)
