SELECT 'country' AS table_name, count(*) AS rows FROM country
UNION ALL SELECT 'city', count(*) FROM city
UNION ALL SELECT 'origin', count(*) FROM origin
UNION ALL SELECT 'botanist', count(*) FROM botanist
UNION ALL SELECT 'plant', count(*) FROM plant
UNION ALL SELECT 'photo', count(*) FROM photo
