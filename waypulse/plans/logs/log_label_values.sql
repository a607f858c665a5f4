WITH entries AS (SELECT * FROM {{labelled_entries}} WHERE job <> '')
SELECT 'job' AS label, '' AS job, '' AS component, entries.job AS value FROM entries
UNION SELECT 'component', job, '', component FROM entries WHERE component <> ''
UNION SELECT 'stage', job, component, stage FROM entries WHERE component <> '' AND stage <> ''
