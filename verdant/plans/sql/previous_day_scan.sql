SELECT * FROM reading
WHERE reading_taken >= TIMESTAMP '2026-04-15 00:00:00' AND reading_taken < TIMESTAMP '2026-04-16 00:00:00'
