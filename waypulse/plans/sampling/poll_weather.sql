WITH calls AS (
    SELECT *, try_cast(body AS JSON) AS report
    FROM provider_responses
    WHERE kind = 'weather' AND poll_id IS NOT NULL AND attempt BETWEEN 1 AND 3
), good AS (
    SELECT poll_id, attempt,
           if(json_type(report, '$.current.condition.text') = 'VARCHAR',
              report ->> '$.current.condition.text', 'Unknown') AS weather_conditions,
           if(json_type(report, '$.current.temp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              (report ->> '$.current.temp_c')::DOUBLE, 0) AS temperature,
           if(json_type(report, '$.current.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              (report ->> '$.current.humidity')::DOUBLE, 0) AS humidity
    FROM calls
    WHERE status = 200 AND json_type(report) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY attempt, call_id) = 1
)
SELECT * FROM (SELECT DISTINCT poll_id FROM calls) LEFT JOIN good USING (poll_id)
