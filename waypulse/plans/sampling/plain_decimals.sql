-- Every number that a request or a map link holds, with its shortest text without an exponent.
WITH numbers AS (
    SELECT unnest([latitude, longitude]) AS number FROM {{route_points}}
    UNION SELECT unnest([start_lat, start_lon, end_lat, end_lon]) FROM roads
    UNION SELECT unnest([lat, lon, radius_m]) FROM {{coordinate_validation}}
), parts AS (
    SELECT number, string_split(abs(number)::VARCHAR, 'e-') AS part FROM numbers
)
SELECT number,
       if(number < 0, '-', '')
           || coalesce('0.' || repeat('0', part[2]::INT - 1) || replace(part[1], '.', ''), part[1]) AS text
FROM parts
