SELECT country_name, avg(watering_count) AS mean_watering_count, count(*) AS plant_days
FROM @summary_history h WHERE country_name IS NOT NULL GROUP BY country_name
