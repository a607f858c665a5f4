SELECT job, component, unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS line
FROM {{formatted_records}}
