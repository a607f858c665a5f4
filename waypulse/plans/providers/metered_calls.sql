SELECT DISTINCT call_id, fetched_at, make_timestamp(epoch_us(fetched_at))::DATE AS day, kind, status,
       if(kind = 'weather', 'weather', 'traffic') AS api,
       CASE WHEN status = 200 AND (kind <> 'weather' OR json_type(try_cast(body AS JSON)) = 'OBJECT') THEN 'success'
            WHEN kind = 'flow' AND status NOT IN (200, 429) THEN 'ignored'
            ELSE 'failure' END AS outcome
FROM provider_responses
WHERE kind IN ('route', 'flow', 'weather')
