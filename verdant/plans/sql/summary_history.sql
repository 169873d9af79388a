SELECT s.*, p.english_name, co.country_name
FROM @daily_summary s
JOIN plant p ON s.plant_id = p.id
JOIN origin o ON p.origin_id = o.id
JOIN city c ON o.city_id = c.id
JOIN country co ON c.country_id = co.id
