SELECT *, 7 AS field_count FROM weather_data
