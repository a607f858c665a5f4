WITH parsed AS (
    SELECT entry_id, ts, job, component, try_cast(line AS JSON) AS document,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(document, ['$.stage', '$.level', '$.message', '$.timestamp'])] AS texts
    FROM {{labelled_entries}}
    WHERE job <> '' AND component <> ''
)
SELECT entry_id, ts, job, component, json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS is_json,
       texts[1] AS stage, texts[2] AS level, texts[3] AS message, texts[4] AS time_text
FROM parsed
