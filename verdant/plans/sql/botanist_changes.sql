SELECT id, plant_id, reading_taken AS changed_at, prev AS previous_botanist_id, botanist_id FROM (
  SELECT *, lag(botanist_id) OVER (PARTITION BY plant_id ORDER BY reading_taken, id) AS prev
  FROM reading WHERE plant_id IS NOT NULL AND reading_taken IS NOT NULL AND botanist_id IS NOT NULL
) t WHERE prev IS NOT NULL AND prev <> botanist_id
