WITH files AS (
    SELECT file_path, regexp_split_to_array(content, '\r\n|\r|\n') AS lines
    FROM task_log_files
    WHERE suffix(lower(file_path), '.log') OR suffix(lower(file_path), '.txt')
)
SELECT file_path, line_no, trim(line, E' \t\n\r\f' || chr(11)) AS line
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM files) numbered
WHERE contains(numbered.line, 'Timeout')
