SELECT DISTINCT CAST(plant_id AS VARCHAR) || '-' || english_name AS plant_label, plant_id
FROM @live_readings l WHERE english_name IS NOT NULL
