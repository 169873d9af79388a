WITH RECURSIVE payload AS (
  SELECT poll_id, endpoint_id, fetched_at, CAST(body AS JSON) AS j FROM @_flat_responses r WHERE is_payload
),
field AS (
  SELECT poll_id, endpoint_id, fetched_at, e.key AS path, e.value AS v FROM payload, json_each(payload.j) e
  UNION ALL
  SELECT poll_id, endpoint_id, fetched_at, field.path || '.' || e.key, e.value
  FROM field, json_each(field.v) e WHERE json_type(field.v) = 'OBJECT'
)
SELECT path,
  CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type,
  count(*) AS payloads, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
  path IN ('plant_id', 'temperature', 'soil_moisture', 'recording_taken', 'name', 'last_watered', 'scientific_name', 'images',
    'images.original_url', 'botanist', 'botanist.name', 'botanist.email', 'botanist.phone', 'origin_location',
    'origin_location.latitude', 'origin_location.longitude', 'origin_location.city', 'origin_location.country') AS used
FROM field GROUP BY ALL
