SELECT level, job, component, service_name, stage, epoch_ns(logged_at) AS ts_ns, text[:19] AS time_text,
       trim(regexp_extract_all(text, '- (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (.*)', 2)[1], E' \t\n\r\f' || chr(11))
           AS message
FROM {{formatted_records}}
