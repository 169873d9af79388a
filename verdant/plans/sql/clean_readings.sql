SELECT poll_id, endpoint_id, plant_id, english_name, soil_temperature, latitude, longitude, city_name,
       country_name, botanist_name, botanist_email, botanist_phone, last_watered, soil_moisture,
       reading_taken, photo_link, scientific_name
FROM @_flat_responses f
WHERE has_keys AND soil_moisture IS NOT NULL AND soil_temperature IS NOT NULL
