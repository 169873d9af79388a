SELECT id, plant_id, reading_taken, value, diff FROM (
  SELECT id, plant_id, reading_taken, soil_moisture AS value,
         soil_moisture - lag(soil_moisture) OVER (PARTITION BY plant_id
             ORDER BY reading_taken ASC NULLS LAST, id ASC) AS diff
  FROM @live_readings l
) t WHERE diff IS NULL OR abs(diff) < 10
