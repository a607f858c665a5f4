SELECT if(json_type(try_cast(line AS JSON), '$.message') = 'VARCHAR', line ->> '$.message', line) AS message,
       count(*) AS entries
FROM {{labelled_entries}}
WHERE level IN ('ERROR', 'CRITICAL') OR log_level IN ('ERROR', 'CRITICAL')
GROUP BY message
