SELECT *, coalesce(labels['job'], '') AS job, coalesce(labels['component'], '') AS component,
       coalesce(labels['stage'], '') AS stage, coalesce(labels['level'], '') AS level,
       coalesce(labels['dag_id'], '') AS dag_id, coalesce(labels['task_id'], '') AS task_id,
       coalesce(labels['log_level'], '') AS log_level,
       coalesce(array_to_string(
           [l.key || '=' || l.value FOR l IN list_sort(map_entries(labels)) IF l.value <> ''], ','), '') AS label_set
FROM log_entries
