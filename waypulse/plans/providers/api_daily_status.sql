WITH calls AS (
    SELECT *, count(*) FILTER (outcome = 'success')
                  OVER (PARTITION BY day, api ORDER BY fetched_at DESC, call_id DESC) = 0
              AND outcome = 'failure' AS in_streak
    FROM {{metered_calls}}
), numbered AS (
    SELECT *, count(*) FILTER (in_streak) OVER (PARTITION BY day, api ORDER BY fetched_at, call_id) AS nth FROM calls
), calendar AS (
    SELECT day, unnest(['traffic', 'weather']) AS api
    FROM (SELECT unnest(generate_series(min(day), max(day) + 1, INTERVAL 1 DAY))::DATE AS day FROM calls)
)
SELECT day, api, count(call_id) AS calls, count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (in_streak) AS failures,
       count(*) FILTER (in_streak AND kind = 'route' AND nth >= 5) > 0 AS is_down
FROM calendar LEFT JOIN numbered USING (day, api)
GROUP BY day, api
