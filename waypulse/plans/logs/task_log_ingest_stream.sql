WITH files AS (
    SELECT file_path, modified_at, regexp_split_to_array(content, '\r?\n') AS pieces,
           if(pieces[-1] = '', pieces[:-2], pieces) AS lines,
           regexp_extract(
               file_path, 'dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/(?:map_index=-?\d+/)?attempt=(\d+)\.log$',
               ['dag', 'run', 'task', 'attempt']) AS path
    FROM task_log_files
    WHERE suffix(file_path, '.log') AND content <> ''
), parsed AS (
    SELECT *, regexp_extract(line, '(?s)^\[([-0-9T:+.]+)\] \{[^}]+\} ([A-Z]+) - (.*)',
                             ['time', 'level', 'rest']) AS head
    FROM (SELECT * EXCLUDE (pieces, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
)
SELECT file_path, line_no::INT AS line_no, nullif(path.dag, '') AS dag_id, nullif(path.run, '') AS run_id,
       nullif(path.task, '') AS task_id, try_cast(path.attempt AS INT) AS attempt,
       coalesce(if(regexp_full_match(head.time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}'),
                   try_strptime(head.time, '%Y-%m-%dT%H:%M:%S.%g%z'), NULL), modified_at) AS ts,
       nullif(head.level, '') AS log_level, if(head.level = '', line, head.rest) AS message
FROM parsed
