SELECT country_name, avg(mean_soil_moisture) AS mean_soil_moisture,
       avg(mean_soil_temperature) AS mean_soil_temperature
FROM @summary_history h WHERE country_name IS NOT NULL GROUP BY country_name
