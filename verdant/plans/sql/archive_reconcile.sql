WITH h AS (SELECT id, CAST(reading_taken AS DATE) AS dh,
                  (reading_taken, last_watered, soil_moisture, soil_temperature, plant_id, botanist_id) AS hv
           FROM reading),
     a AS (SELECT DISTINCT id, CAST(reading_taken AS DATE) AS da,
                  (reading_taken, last_watered, soil_moisture, soil_temperature, plant_id, botanist_id) AS av
           FROM archived_reading),
     p AS (SELECT coalesce(h.id, a.id) AS id, h.dh, a.da, h.id IS NOT NULL AS in_h, a.id IS NOT NULL AS in_a,
                  h.id IS NOT NULL AND a.id IS NOT NULL AND hv IS DISTINCT FROM av AS mism
           FROM h FULL JOIN a ON h.id = a.id),
     d AS (SELECT dh AS day, * FROM p WHERE dh IS NOT NULL
           UNION ALL SELECT da AS day, * FROM p WHERE da IS NOT NULL AND (dh IS NULL OR da <> dh)),
     c AS (SELECT day,
             count(*) FILTER (WHERE in_h AND dh = day) AS hot_ids,
             count(*) FILTER (WHERE in_a AND da = day) AS archived_ids,
             count(*) FILTER (WHERE in_h AND in_a) AS both_ids,
             count(*) FILTER (WHERE in_h AND NOT in_a AND dh = day) AS hot_only_ids,
             count(*) FILTER (WHERE mism) AS mismatched_ids
           FROM d GROUP BY day),
     r AS (SELECT CAST(reading_taken AS DATE) AS day, count(*) AS archived_rows FROM archived_reading GROUP BY 1)
SELECT c.day, hot_ids, archived_ids, coalesce(archived_rows, 0) AS archived_rows, both_ids, hot_only_ids,
       mismatched_ids
FROM c LEFT JOIN r ON c.day = r.day
