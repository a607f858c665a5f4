SELECT DISTINCT call_id, kind, url,
       string_split(if(contains(url, '?'), split_part(url[instr(url, '?') + 1:], '#', 1), ''), '&') AS parameters,
       list_sort(list_distinct([p[5:] FOR p IN parameters IF p LIKE 'key=_%'])) AS keys
FROM provider_responses
