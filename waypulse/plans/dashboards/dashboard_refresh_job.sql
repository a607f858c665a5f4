SELECT panel, row_count, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'errors_by_stage' AS panel, count(*) AS row_count, sum(entries) AS total FROM {{errors_by_stage}}
    UNION ALL SELECT 'stage_activity_share', count(*), sum(entries) FROM {{stage_activity_share}}
    UNION ALL SELECT 'stream_error_gauge', count(*), sum(entries) FROM {{stream_error_gauge}}
    UNION ALL SELECT 'level_distribution', count(*), sum(entries) FROM {{level_distribution}}
    UNION ALL SELECT 'error_rate_series', count(*), sum(value) FILTER (log_type = 'Total Logs')
              FROM {{error_rate_series}}
    UNION ALL SELECT 'error_rate_summary', count(*), sum(end_value) FILTER (log_type = 'Total Logs')
              FROM {{error_rate_summary}}
    UNION ALL SELECT 'volume_by_component', count(*), sum(entries) FROM {{volume_by_component}}
    UNION ALL SELECT 'volume_by_stage', count(*), sum(entries) FROM {{volume_by_stage}}
    UNION ALL SELECT 'dag_error_gauge', count(*), sum(entries) FROM {{dag_error_gauge}}
    UNION ALL SELECT 'dag_volume_by_level', count(*), sum(entries) FROM {{dag_volume_by_level}}
    UNION ALL SELECT 'errors_by_task', count(*), sum(entries) FROM {{errors_by_task}}
    UNION ALL SELECT 'top_log_streams', count(*), sum(entries) FROM {{top_log_streams}}
)
