SELECT call_id, kind,
       list_reduce([url] || [pair[2] FOR pair IN list_sort([(-length(key), key) FOR key IN keys])],
                   lambda text, key: replace(text, key, '****')) AS masked_url,
       coalesce(array_to_string([p FOR p IN parameters IF p NOT LIKE 'key=%'], '&'), '') AS safe_params
FROM {{request_parameters}}
