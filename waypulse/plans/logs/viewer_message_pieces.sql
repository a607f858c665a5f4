SELECT *, string_split(try_cast(raw_log AS JSON) ->> '$.message', ' - ') AS pieces
FROM {{log_viewer_entries}}
WHERE json_type(try_cast(raw_log AS JSON), '$.message') = 'VARCHAR'
