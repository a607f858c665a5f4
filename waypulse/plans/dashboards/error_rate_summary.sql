SELECT job, component, stage, log_type, arg_min(value, step_ts) AS start_value, arg_max(value, step_ts) AS end_value,
       100 * (end_value - start_value) / nullif(start_value, 0) AS change_pct,
       CASE WHEN log_type = 'Percentage of critical/Error' THEN if(end_value >= 55, 'red', 'green') END AS band
FROM {{five_minute_error_rates}}
GROUP BY job, component, stage, log_type
