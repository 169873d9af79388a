SELECT poll_id, endpoint_id,
  CASE WHEN NOT is_payload THEN 'invalid_json'
       WHEN error_key THEN 'error_object'
       WHEN NOT has_keys THEN 'missing_key'
       WHEN soil_moisture IS NULL THEN 'bad_moisture'
       ELSE 'bad_temperature' END AS reason,
  body
FROM @_flat_responses f
WHERE status = 200 AND NOT (has_keys AND soil_moisture IS NOT NULL AND soil_temperature IS NOT NULL)
