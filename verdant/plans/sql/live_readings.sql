SELECT r.id, r.reading_taken, r.last_watered, r.soil_moisture, r.soil_temperature, r.plant_id,
       r.botanist_id, p.english_name, p.scientific_name, b.botanist_name, b.botanist_email
FROM reading r JOIN plant p ON r.plant_id = p.id LEFT JOIN botanist b ON r.botanist_id = b.id
