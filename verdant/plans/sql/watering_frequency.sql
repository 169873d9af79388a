SELECT CAST(plant_id AS VARCHAR) || '-' || english_name AS plant_label,
       avg(watering_count) AS mean_watering_count
FROM @summary_history h WHERE english_name IS NOT NULL GROUP BY 1
