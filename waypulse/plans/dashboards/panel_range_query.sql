WITH requests(request, job, component, stage, by_label, range_s, step_s, window_s) AS (
    VALUES ('zoom', 'traffic_ingest', 'consumer', '(?s).*', 'stage', 3600, 15, 300),
           ('week', '.+_ingest', 'provider_client', '.+_call', 'level', 7 * 86400, 600, 300),
           ('history', '.+', '(?s).*', '(?s).*', 'component', 28 * 86400, 7 * 3600, 86400)
), steps AS (
    SELECT request, window_s,
           epoch_us(TIMESTAMPTZ '2025-04-14 00:00:00+00') - 1000000 * unnest(range(0, range_s + 1, step_s)) AS step_us
    FROM requests
), chosen AS (
    SELECT request, coalesce(labels[by_label], '') AS series, epoch_us(ts) AS us
    FROM requests JOIN log_entries
      ON regexp_full_match(coalesce(labels['job'], ''), job)
     AND regexp_full_match(coalesce(labels['component'], ''), component)
     AND regexp_full_match(coalesce(labels['stage'], ''), stage)
)
SELECT request, series, to_timestamp(step_us // 1000000) AS step_ts, count(*) AS entries
FROM chosen JOIN steps USING (request)
WHERE us > step_us - 1000000::BIGINT * window_s AND us <= step_us
GROUP BY ALL
