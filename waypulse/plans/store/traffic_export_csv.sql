SELECT * REPLACE (nullif(road_name, '') AS road_name, nullif(mapurl, '') AS mapurl,
                  nullif(traffic_condition, '') AS traffic_condition, nullif(weather_id, '') AS weather_id)
FROM traffic_data
