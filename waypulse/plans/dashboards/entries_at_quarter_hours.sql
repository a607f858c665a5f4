SELECT *, to_timestamp((epoch_us(ts) + 899999999) // 900000000 * 900) AS step_ts FROM {{labelled_entries}}
