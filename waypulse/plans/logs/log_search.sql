SELECT entry_id, ts, job, stage, line
FROM {{labelled_entries}}
WHERE labels['service_name'] = 'worker'
  AND regexp_full_match(job, '(road|traffic)_ingest') AND regexp_full_match(stage, '(.+_call)?')
  AND contains(line, 'provider') AND regexp_matches(line, 'timed? out|in [0-9]{4} ms')
  AND ts >= TIMESTAMPTZ '2025-03-15 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-13 23:00:00+00'
