SELECT city_name, count(DISTINCT country_id) AS countries, count(*) AS cities
FROM city WHERE city_name IS NOT NULL GROUP BY city_name HAVING count(DISTINCT country_id) >= 2
