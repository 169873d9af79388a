SELECT plant_id, prev AS gap_start, reading_taken AS gap_end,
       (epoch_us(reading_taken) - epoch_us(prev)) // 1000000 AS gap_seconds
FROM (SELECT plant_id, reading_taken, lag(reading_taken) OVER (PARTITION BY plant_id ORDER BY reading_taken) AS prev
      FROM (SELECT DISTINCT plant_id, reading_taken FROM reading
            WHERE plant_id IS NOT NULL AND reading_taken IS NOT NULL) d) t
WHERE epoch_us(reading_taken) - epoch_us(prev) > CAST(6 AS BIGINT) * 3600 * 1000000
