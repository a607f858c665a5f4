WITH searches AS (
    SELECT DISTINCT call_id, subject, try_cast(body AS JSON) -> '$.items[*]' AS items
    FROM provider_responses
    WHERE kind = 'search' AND status = 200
)
SELECT call_id, hit_no, subject, item ->> 'title' AS title, item ->> 'link' AS link
FROM (SELECT call_id, subject, unnest(items) AS item, generate_subscripts(items, 1)::INT AS hit_no FROM searches)
