SELECT p.id AS plant_id, p.english_name, l.last_reading_taken,
       (epoch_us(TIMESTAMP '2026-04-16 00:00:00') - epoch_us(l.last_reading_taken)) / 3600000000.0 AS hours_silent
FROM plant p LEFT JOIN (
  SELECT plant_id, max(reading_taken) AS last_reading_taken FROM reading
  WHERE plant_id IS NOT NULL AND reading_taken <= TIMESTAMP '2026-04-16 00:00:00' GROUP BY plant_id
) l ON p.id = l.plant_id
WHERE l.last_reading_taken IS NULL OR l.last_reading_taken < TIMESTAMP '2026-04-16 00:00:00' - INTERVAL 3 HOUR
