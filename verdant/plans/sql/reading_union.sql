SELECT id, reading_taken, last_watered, soil_moisture, soil_temperature, plant_id, botanist_id FROM reading
UNION ALL
SELECT DISTINCT id, reading_taken, last_watered, soil_moisture, soil_temperature, plant_id, botanist_id
FROM archived_reading WHERE id NOT IN (SELECT id FROM reading)
