SELECT id, reading_taken, plant_id, CAST(reading_taken AS DATE) AS day FROM reading
WHERE reading_taken IS NOT NULL
  AND id NOT IN (SELECT id FROM archived_reading)
  AND CAST(reading_taken AS DATE) IN (SELECT make_date(year, month, day) FROM archived_reading)
