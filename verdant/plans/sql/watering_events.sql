SELECT DISTINCT l.plant_id, l.last_watered
FROM @live_readings l
JOIN (SELECT plant_id, min(reading_taken) AS earliest FROM @despike d GROUP BY plant_id) e
  ON l.plant_id = e.plant_id
WHERE l.last_watered IS NOT NULL AND l.last_watered > e.earliest
