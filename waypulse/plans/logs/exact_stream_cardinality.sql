SELECT make_timestamp(epoch_us(ts))::DATE AS day, job, count(*) AS entries, count(DISTINCT label_set) AS streams
FROM {{labelled_entries}}
GROUP BY day, job
