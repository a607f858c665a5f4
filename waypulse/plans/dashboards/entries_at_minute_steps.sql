-- Each entry once for each of the five whole minutes whose five-minute window holds it.
SELECT *, to_timestamp(((epoch_us(ts) + 59999999) // 60000000 + unnest([0, 1, 2, 3, 4])) * 60) AS step_ts
FROM {{labelled_entries}}
