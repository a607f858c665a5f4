WITH typed AS (
    SELECT run_id, coalesce(radius_m, 500) AS radius_m,
           trim(coalesce(latitude, '28.60507059568563'), E' \t\n\r\f' || chr(11)) AS lat,
           trim(coalesce(longitude, '77.44698311030206'), E' \t\n\r\f' || chr(11)) AS lon,
           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number
    FROM discovery_runs
), checked AS (
    SELECT *, CASE WHEN lat = '' OR lon = '' THEN 'missing'
                   WHEN regexp_full_match(lat, number) AND abs(try_cast(lat AS DOUBLE)) <= 90
                    AND regexp_full_match(lon, number) AND abs(try_cast(lon AS DOUBLE)) <= 180 THEN 'valid'
                   ELSE 'invalid' END AS status
    FROM typed
)
SELECT run_id, status, if(status = 'valid', lat::DOUBLE, NULL) AS lat, if(status = 'valid', lon::DOUBLE, NULL) AS lon,
       radius_m
FROM checked
