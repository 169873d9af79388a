SELECT plant_id, 'reading' AS kind, reading_taken AS at, value, id AS row_id FROM @despike d
UNION ALL
SELECT plant_id, 'watering', last_watered, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT) FROM @watering_events w
