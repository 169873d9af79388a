-- Shared part: every distinct landed response with its cleaning flags and
-- its typed reading columns.
SELECT poll_id, endpoint_id, status, body, fetched_at, is_object, is_payload, error_key,
  is_payload AND coalesce(json_exists(j, '$.plant_id') AND json_exists(j, '$.temperature')
    AND json_exists(j, '$.soil_moisture') AND json_exists(j, '$.recording_taken'), false) AS has_keys,
  CASE WHEN pid = floor(pid) THEN CAST(pid AS BIGINT) END AS plant_id,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS english_name,
  CASE WHEN temp BETWEEN -10 AND 60 THEN temp END AS soil_temperature,
  CASE WHEN NOT isnan(lat) THEN lat END AS latitude,
  CASE WHEN NOT isnan(lon) THEN lon END AS longitude,
  CASE WHEN json_type(j, '$.origin_location.city') = 'VARCHAR' THEN json_extract_string(j, '$.origin_location.city') END AS city_name,
  CASE WHEN json_type(j, '$.origin_location.country') = 'VARCHAR' THEN json_extract_string(j, '$.origin_location.country') END AS country_name,
  CASE WHEN json_type(j, '$.botanist.name') = 'VARCHAR' THEN json_extract_string(j, '$.botanist.name') END AS botanist_name,
  CASE WHEN json_type(j, '$.botanist.email') = 'VARCHAR' THEN json_extract_string(j, '$.botanist.email') END AS botanist_email,
  CASE WHEN json_type(j, '$.botanist.phone') = 'VARCHAR' THEN json_extract_string(j, '$.botanist.phone') END AS botanist_phone,
  CASE WHEN regexp_matches(lw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
       THEN CAST(TRY_CAST(lw AS TIMESTAMPTZ) AS TIMESTAMP) END AS last_watered,
  CASE WHEN moist >= 0 THEN moist END AS soil_moisture,
  CASE WHEN regexp_matches(rt, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
       THEN CAST(TRY_CAST(rt AS TIMESTAMPTZ) AS TIMESTAMP) END AS reading_taken,
  CASE WHEN json_type(j, '$.images.original_url') = 'VARCHAR' THEN json_extract_string(j, '$.images.original_url') END AS photo_link,
  CASE WHEN json_type(j, '$.scientific_name') = 'VARCHAR' THEN json_extract_string(j, '$.scientific_name')
       WHEN json_type(j, '$.scientific_name') = 'ARRAY'
       THEN replace(CASE WHEN json_type(j, '$.scientific_name[0]') = 'VARCHAR'
                         THEN json_extract_string(j, '$.scientific_name[0]') END, '''', '"') END AS scientific_name
FROM (
  SELECT *,
    CASE WHEN NOT isnan(TRY_CAST(json_extract_string(j, '$.plant_id') AS DOUBLE))
         THEN TRY_CAST(json_extract_string(j, '$.plant_id') AS DOUBLE) END AS pid,
    CASE WHEN NOT isnan(TRY_CAST(json_extract_string(j, '$.temperature') AS DOUBLE))
         THEN TRY_CAST(json_extract_string(j, '$.temperature') AS DOUBLE) END AS temp,
    CASE WHEN NOT isnan(TRY_CAST(json_extract_string(j, '$.soil_moisture') AS DOUBLE))
         THEN TRY_CAST(json_extract_string(j, '$.soil_moisture') AS DOUBLE) END AS moist,
    TRY_CAST(json_extract_string(j, '$.origin_location.latitude') AS DOUBLE) AS lat,
    TRY_CAST(json_extract_string(j, '$.origin_location.longitude') AS DOUBLE) AS lon,
    CASE WHEN json_type(j, '$.last_watered') = 'VARCHAR' THEN trim(json_extract_string(j, '$.last_watered')) END AS lw,
    CASE WHEN json_type(j, '$.recording_taken') = 'VARCHAR' THEN trim(json_extract_string(j, '$.recording_taken')) END AS rt,
    is_object AND status = 200 AS is_payload,
    is_object AND status = 200 AND coalesce(json_exists(j, '$.error'), false) AS error_key
  FROM (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object
    FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
          FROM (SELECT DISTINCT ON (poll_id, endpoint_id) * FROM poll_response) d) p
  ) o
) x
