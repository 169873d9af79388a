SELECT DISTINCT plant_id,
  last_value(id) OVER w AS last_id,
  last_value(reading_taken IGNORE NULLS) OVER w AS reading_taken,
  last_value(last_watered IGNORE NULLS) OVER w AS last_watered,
  last_value(soil_moisture IGNORE NULLS) OVER w AS soil_moisture,
  last_value(soil_temperature IGNORE NULLS) OVER w AS soil_temperature,
  last_value(botanist_id IGNORE NULLS) OVER w AS botanist_id
FROM reading WHERE plant_id IS NOT NULL
WINDOW w AS (PARTITION BY plant_id ORDER BY reading_taken ASC NULLS LAST, id ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
