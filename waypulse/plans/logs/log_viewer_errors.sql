SELECT payload_id, stream_no, entry_no, log_id, texts[1] AS time_text, texts[2] AS log_level, texts[3] AS error_message
FROM (SELECT *, [trim(p, E' \t\n\r\f' || chr(11)) FOR p IN pieces] AS texts FROM {{viewer_message_pieces}})
WHERE job = 'db_connect' AND len(pieces) >= 3
