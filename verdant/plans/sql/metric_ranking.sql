SELECT country_name, mean_soil_moisture AS value,
       row_number() OVER (ORDER BY mean_soil_moisture DESC NULLS LAST, country_name ASC) AS position
FROM @country_means m
