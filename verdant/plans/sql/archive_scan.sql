SELECT * FROM archived_reading
