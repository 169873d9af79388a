WITH r AS (SELECT * FROM @clean_readings c)
SELECT 'country' AS table_name, count(DISTINCT country_name) AS rows FROM r
UNION ALL SELECT 'city', count(*) FROM (SELECT DISTINCT city_name, country_name FROM r
  WHERE NOT (city_name IS NULL AND country_name IS NULL)) x
UNION ALL SELECT 'origin', count(*) FROM (SELECT DISTINCT latitude, longitude, city_name, country_name FROM r
  WHERE NOT (latitude IS NULL AND longitude IS NULL AND city_name IS NULL AND country_name IS NULL)) x
UNION ALL SELECT 'plant', count(*) FROM (SELECT DISTINCT english_name, scientific_name, latitude, longitude,
  city_name, country_name FROM r
  WHERE NOT (english_name IS NULL AND scientific_name IS NULL AND latitude IS NULL AND longitude IS NULL
             AND city_name IS NULL AND country_name IS NULL)) x
UNION ALL SELECT 'botanist', count(*) FROM (SELECT DISTINCT botanist_name, botanist_email, botanist_phone FROM r
  WHERE NOT (botanist_name IS NULL AND botanist_email IS NULL AND botanist_phone IS NULL)) x
UNION ALL SELECT 'reading', count(*) FROM (SELECT DISTINCT reading_taken, last_watered, soil_moisture,
  soil_temperature, english_name, scientific_name, latitude, longitude, city_name, country_name,
  botanist_name, botanist_email, botanist_phone FROM r) x
UNION ALL SELECT 'photo', count(*) FROM (SELECT DISTINCT english_name, scientific_name, latitude, longitude,
  city_name, country_name, photo_link FROM r WHERE photo_link IS NOT NULL) x
