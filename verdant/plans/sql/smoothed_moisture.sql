WITH RECURSIVE r AS (
  SELECT id, plant_id, reading_taken, soil_moisture,
         row_number() OVER (PARTITION BY plant_id ORDER BY reading_taken, id) AS rn
  FROM reading WHERE plant_id IS NOT NULL AND reading_taken IS NOT NULL AND soil_moisture IS NOT NULL
), s AS (
  SELECT id, plant_id, reading_taken, rn, soil_moisture AS smoothed FROM r WHERE rn = 1
  UNION ALL
  SELECT r.id, r.plant_id, r.reading_taken, r.rn, 0.3 * r.soil_moisture + 0.7 * s.smoothed
  FROM s JOIN r ON r.plant_id = s.plant_id AND r.rn = s.rn + 1
)
SELECT id, plant_id, reading_taken, smoothed FROM s
