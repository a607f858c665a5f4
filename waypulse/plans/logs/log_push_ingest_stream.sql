SELECT label_set, ts_ns, line, count(*) AS deliveries, min(received_at) AS received_at,
       if(epoch_ns(min(received_at) - INTERVAL 168 HOURS) > ts_ns, 'too_old', 'accepted') AS status
FROM {{pushed_entries}}
GROUP BY label_set, ts_ns, line
