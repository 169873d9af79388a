SELECT 'city' AS table_name, 'orphan' AS kind, id, 'country_id' AS column_name, country_id AS bad_value
FROM city WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM country WHERE id IS NOT NULL)
UNION ALL SELECT 'origin', 'orphan', id, 'city_id', city_id
FROM origin WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM city WHERE id IS NOT NULL)
UNION ALL SELECT 'plant', 'orphan', id, 'origin_id', origin_id
FROM plant WHERE origin_id IS NOT NULL AND origin_id NOT IN (SELECT id FROM origin WHERE id IS NOT NULL)
UNION ALL SELECT 'reading', 'orphan', id, 'plant_id', plant_id
FROM reading WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT id FROM plant WHERE id IS NOT NULL)
UNION ALL SELECT 'reading', 'orphan', id, 'botanist_id', botanist_id
FROM reading WHERE botanist_id IS NOT NULL AND botanist_id NOT IN (SELECT id FROM botanist WHERE id IS NOT NULL)
UNION ALL SELECT 'photo', 'orphan', id, 'plant_id', plant_id
FROM photo WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT id FROM plant WHERE id IS NOT NULL)
UNION ALL SELECT t, 'duplicate_id', id, 'id', id FROM (
  SELECT 'country' AS t, id FROM country UNION ALL SELECT 'city', id FROM city
  UNION ALL SELECT 'origin', id FROM origin UNION ALL SELECT 'botanist', id FROM botanist
  UNION ALL SELECT 'plant', id FROM plant UNION ALL SELECT 'reading', id FROM reading
  UNION ALL SELECT 'photo', id FROM photo) x
WHERE id IS NOT NULL GROUP BY t, id HAVING count(*) > 1
UNION ALL SELECT t, 'null_id', NULL, 'id', NULL FROM (
  SELECT 'country' AS t, id FROM country UNION ALL SELECT 'city', id FROM city
  UNION ALL SELECT 'origin', id FROM origin UNION ALL SELECT 'botanist', id FROM botanist
  UNION ALL SELECT 'plant', id FROM plant UNION ALL SELECT 'reading', id FROM reading
  UNION ALL SELECT 'photo', id FROM photo) y
WHERE id IS NULL GROUP BY t
