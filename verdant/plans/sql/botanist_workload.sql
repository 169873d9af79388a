SELECT botanist_id, CAST(reading_taken AS DATE) AS day, count(*) AS readings, count(DISTINCT plant_id) AS plants
FROM @reading_union u
WHERE botanist_id IS NOT NULL AND reading_taken IS NOT NULL GROUP BY 1, 2
