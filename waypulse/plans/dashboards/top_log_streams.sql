SELECT job, step_ts, row_number() OVER (PARTITION BY job, step_ts ORDER BY count(*) DESC, label_set)::INT AS place,
       label_set, count(*) AS entries
FROM {{entries_at_quarter_hours}}
WHERE job <> ''
GROUP BY job, step_ts, label_set
QUALIFY place <= 10
