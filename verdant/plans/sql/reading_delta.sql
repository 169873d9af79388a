SELECT id, plant_id, reading_taken,
  soil_moisture - lag(soil_moisture) OVER w AS moisture_delta,
  soil_temperature - lag(soil_temperature) OVER w AS temperature_delta
FROM reading WHERE plant_id IS NOT NULL
WINDOW w AS (PARTITION BY plant_id ORDER BY reading_taken ASC NULLS LAST, id ASC)
