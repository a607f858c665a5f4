WITH keys AS (
    SELECT string_agg(regexp_escape(key), '|' ORDER BY length(key) DESC) AS pattern
    FROM (SELECT DISTINCT unnest(keys) AS key FROM {{request_parameters}})
)
SELECT entry_id, ts, coalesce(labels['job'], '') AS job, len(regexp_extract_all(line, pattern))::INT AS leaks,
       regexp_replace(line, pattern, '****', 'g') AS masked_line
FROM log_entries JOIN keys ON regexp_matches(line, pattern)
