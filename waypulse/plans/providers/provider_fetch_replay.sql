WITH attempts AS (
    SELECT poll_id, unnest([1, 2, 3]) AS attempt
    FROM (SELECT DISTINCT poll_id FROM provider_responses WHERE poll_id IS NOT NULL)
), recorded AS (
    SELECT poll_id, attempt, status, body FROM provider_responses WHERE kind = 'weather'
    QUALIFY row_number() OVER (PARTITION BY poll_id, attempt ORDER BY call_id) = 1
), answered AS (
    SELECT *, min(if(status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', attempt, 3))
                  OVER (PARTITION BY poll_id) AS last_attempt
    FROM attempts LEFT JOIN recorded USING (poll_id, attempt)
)
SELECT poll_id, attempt, status, body, attempt = last_attempt AS is_final FROM answered WHERE attempt <= last_attempt
