-- Daily summaries over every reading once, with the number of readings behind each.
SELECT plant_id,
       avg(soil_moisture) AS mean_soil_moisture,
       avg(soil_temperature) AS mean_soil_temperature,
       arg_min(reading_taken, id) AS date,
       count(DISTINCT CASE WHEN CAST(last_watered AS DATE) = CAST(reading_taken AS DATE) THEN last_watered END) AS watering_count,
       max(last_watered) AS most_recent,
       count(*) AS readings
FROM @reading_union r
WHERE plant_id IS NOT NULL AND reading_taken IS NOT NULL
GROUP BY plant_id, CAST(reading_taken AS DATE)
