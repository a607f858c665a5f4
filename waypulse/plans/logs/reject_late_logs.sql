SELECT * FROM {{pushed_entries}} WHERE ts_ns < epoch_ns(received_at - INTERVAL 168 HOURS)
