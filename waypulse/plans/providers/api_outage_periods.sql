WITH calls AS (
    SELECT *, count(*) FILTER (outcome = 'success')
                  OVER (PARTITION BY api ORDER BY fetched_at DESC, call_id DESC) AS successes_to_come
    FROM {{metered_calls}}
)
SELECT api, first(call_id ORDER BY fetched_at, call_id) AS first_call_id, min(fetched_at) AS started_at,
       max(fetched_at) FILTER (outcome = 'failure') AS ended_at, count(*) FILTER (outcome = 'failure') AS failures,
       count(*) FILTER (status = 429) AS rate_limited, max(fetched_at) FILTER (outcome = 'success') AS recovered_at
FROM calls
WHERE outcome <> 'ignored'
GROUP BY api, successes_to_come
HAVING failures >= 5
