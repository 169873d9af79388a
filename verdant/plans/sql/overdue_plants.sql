SELECT english_name, plant_id, last_watered, botanist_name, botanist_email FROM (
  SELECT DISTINCT plant_id,
    last_value(english_name IGNORE NULLS) OVER w AS english_name,
    last_value(last_watered IGNORE NULLS) OVER w AS last_watered,
    last_value(botanist_name IGNORE NULLS) OVER w AS botanist_name,
    last_value(botanist_email IGNORE NULLS) OVER w AS botanist_email
  FROM @live_readings l
  WINDOW w AS (PARTITION BY plant_id ORDER BY last_watered ASC NULLS LAST, id ASC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) t WHERE last_watered < TIMESTAMP '2026-04-16 00:00:00' - INTERVAL 24 HOUR
