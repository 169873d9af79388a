SELECT 'country' AS chart, country_name AS label, CAST(NULL AS BIGINT) AS plant_id, CAST(NULL AS TIMESTAMP) AS date,
       mean_soil_moisture AS moisture, mean_soil_temperature AS temperature, CAST(NULL AS DOUBLE) AS waterings
FROM @country_means m
UNION ALL
SELECT 'watering', plant_label, NULL, NULL, NULL, NULL, mean_watering_count FROM @watering_frequency f
UNION ALL
SELECT 'points', english_name, plant_id, date, mean_soil_moisture, mean_soil_temperature, NULL
FROM @temperature_moisture_points p
