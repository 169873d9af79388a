SELECT * FROM reading
