WITH every AS (
  SELECT id, plant_id, reading_taken, soil_moisture, soil_temperature FROM reading
  UNION ALL
  SELECT DISTINCT id, plant_id, reading_taken, soil_moisture, soil_temperature
  FROM archived_reading WHERE id NOT IN (SELECT id FROM reading)
),
hours AS (
  SELECT plant_id, date_trunc('hour', reading_taken) AS hour, count(*) AS readings,
         avg(soil_moisture) FILTER (isfinite(soil_moisture)) AS m,
         avg(soil_temperature) FILTER (isfinite(soil_temperature)) AS t
  FROM every WHERE plant_id IS NOT NULL AND reading_taken IS NOT NULL GROUP BY 1, 2
),
grid AS (
  SELECT plant_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hours GROUP BY 1
),
known AS (
  SELECT g.plant_id, g.hour, coalesce(h.readings, 0) AS readings, h.m, h.t, epoch(g.hour) AS second,
         CASE WHEN h.m IS NOT NULL THEN epoch(g.hour) END AS m_at, CASE WHEN h.t IS NOT NULL THEN epoch(g.hour) END AS t_at
  FROM grid g LEFT JOIN hours h ON g.plant_id = h.plant_id AND g.hour = h.hour
),
near AS (
  SELECT *, last_value(m IGNORE NULLS) OVER past AS m0, last_value(m_at IGNORE NULLS) OVER past AS m0_at,
         first_value(m IGNORE NULLS) OVER next AS m1, first_value(m_at IGNORE NULLS) OVER next AS m1_at,
         last_value(t IGNORE NULLS) OVER past AS t0, last_value(t_at IGNORE NULLS) OVER past AS t0_at,
         first_value(t IGNORE NULLS) OVER next AS t1, first_value(t_at IGNORE NULLS) OVER next AS t1_at
  FROM known
  WINDOW past AS (PARTITION BY plant_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         next AS (PARTITION BY plant_id ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT plant_id, CAST(hour AS TIMESTAMP) AS hour, readings,
       coalesce(m, m0 + (m1 - m0) * (second - m0_at) / (m1_at - m0_at)) AS soil_moisture,
       coalesce(t, t0 + (t1 - t0) * (second - t0_at) / (t1_at - t0_at)) AS soil_temperature
FROM near
