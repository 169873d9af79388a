SELECT date_trunc('second', max(reading_taken)) AS high_water,
       strftime(date_trunc('second', max(reading_taken)), '%Y-%m-%d %H:%M:%S') AS mark_text
FROM archived_reading
