SELECT id, reading_taken, row_number() OVER (ORDER BY reading_taken ASC NULLS LAST, id ASC) AS position
FROM reading
