SELECT min(id) AS first_id, count(*) AS copies, reading_taken, last_watered, soil_moisture,
       soil_temperature, plant_id, botanist_id
FROM reading
GROUP BY reading_taken, last_watered, soil_moisture, soil_temperature, plant_id, botanist_id
HAVING count(*) >= 2
