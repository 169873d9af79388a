SELECT english_name, plant_id, reading_taken, botanist_name, soil_moisture, last_watered FROM (
  SELECT DISTINCT plant_id,
    last_value(english_name IGNORE NULLS) OVER w AS english_name,
    last_value(reading_taken IGNORE NULLS) OVER w AS reading_taken,
    last_value(botanist_name IGNORE NULLS) OVER w AS botanist_name,
    last_value(soil_moisture IGNORE NULLS) OVER w AS soil_moisture,
    last_value(last_watered IGNORE NULLS) OVER w AS last_watered
  FROM @live_readings l
  WINDOW w AS (PARTITION BY plant_id ORDER BY reading_taken ASC NULLS LAST, id ASC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) t WHERE soil_moisture < 40
