-- Per plant and calendar day of the archive, copies of an id counted once.
SELECT plant_id,
       avg(soil_moisture) AS mean_soil_moisture,
       avg(soil_temperature) AS mean_soil_temperature,
       arg_min(reading_taken, id) AS date,
       count(DISTINCT CASE WHEN CAST(last_watered AS DATE) = CAST(reading_taken AS DATE)
                           THEN last_watered END) AS watering_count,
       max(last_watered) AS most_recent
FROM (SELECT DISTINCT * FROM archived_reading
      WHERE plant_id IS NOT NULL AND reading_taken IS NOT NULL) r
GROUP BY plant_id, CAST(reading_taken AS DATE)
