WITH w AS (SELECT DISTINCT plant_id, last_watered AS watered_at FROM reading
           WHERE plant_id IS NOT NULL AND last_watered IS NOT NULL),
     r AS (SELECT plant_id, reading_taken AS t, id, soil_moisture AS m FROM reading
           WHERE plant_id IS NOT NULL AND reading_taken IS NOT NULL AND soil_moisture IS NOT NULL),
     b AS (SELECT w.plant_id, w.watered_at,
                  (SELECT m FROM r WHERE r.plant_id = w.plant_id AND r.t < w.watered_at
                   ORDER BY r.t DESC, r.id DESC LIMIT 1) AS moisture_before,
                  (SELECT m FROM r WHERE r.plant_id = w.plant_id AND r.t >= w.watered_at
                   ORDER BY r.t ASC, r.id ASC LIMIT 1) AS moisture_after
           FROM w)
SELECT plant_id, watered_at, moisture_before, moisture_after, moisture_after - moisture_before AS rise FROM b
