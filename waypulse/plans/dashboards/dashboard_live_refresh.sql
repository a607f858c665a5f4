SELECT refresh_at, labels['job'] AS job, labels['component'] AS component, coalesce(labels['stage'], '') AS stage,
       count(*) AS entries, count(*) FILTER (labels['level'] IN ('ERROR', 'CRITICAL')) AS errors,
       first(entry_id ORDER BY ts_ns DESC, entry_id DESC) AS newest_entry_id
FROM generate_series(TIMESTAMPTZ '2025-04-13 18:00:00Z', TIMESTAMPTZ '2025-04-14 00:00:00Z', INTERVAL 5 SECOND)
     AS refreshes(refresh_at)
JOIN log_entries ON ts > refresh_at - INTERVAL 5 MINUTE AND ts <= refresh_at AND ingested_at <= refresh_at
WHERE labels['job'] <> '' AND labels['component'] <> ''
GROUP BY ALL
