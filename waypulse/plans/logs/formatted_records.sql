SELECT logged_at, upper(level_name) AS level, coalesce(job, 'default_job') AS job,
       coalesce(component, 'default_component') AS component, coalesce(service_name, 'default_service') AS service_name,
       coalesce(stage, 'unknown') AS stage,
       concat_ws(' - ', strftime(make_timestamp(epoch_us(logged_at)), '%Y-%m-%d %H:%M:%S,%g'), level,
                 coalesce(message, 'None')) AS text
FROM log_records
