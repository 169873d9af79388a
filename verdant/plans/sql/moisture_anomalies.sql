WITH r AS (SELECT id, plant_id, soil_moisture FROM reading
           WHERE plant_id IS NOT NULL AND soil_moisture IS NOT NULL AND isfinite(soil_moisture)),
     s AS (SELECT plant_id, avg(soil_moisture) AS m, stddev_pop(soil_moisture) AS sd FROM r GROUP BY plant_id)
SELECT id, r.plant_id, soil_moisture, (soil_moisture - m) / sd AS z
FROM r JOIN s ON r.plant_id = s.plant_id
WHERE sd > 0 AND abs((soil_moisture - m) / sd) > 3
