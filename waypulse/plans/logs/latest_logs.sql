SELECT job, row_number() OVER (PARTITION BY job ORDER BY ts_ns DESC, entry_id DESC)::INT AS recency,
       entry_id, ts_ns, line
FROM {{labelled_entries}}
WHERE job <> ''
QUALIFY recency <= 500
