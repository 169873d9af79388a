SELECT plant_id, english_name, date, mean_soil_temperature, mean_soil_moisture FROM @summary_history h
