SELECT label_set, step_ts AS last_step_ts, entries,
       if(entries >= min(entries) OVER () + 0.6 * (max(entries) OVER () - min(entries) OVER ()), 'red', 'green') AS band
FROM {{errors_by_stream}}
WHERE step_ts <= TIMESTAMPTZ '2025-04-14 00:00:00+00'
QUALIFY step_ts = max(step_ts) OVER (PARTITION BY label_set)
