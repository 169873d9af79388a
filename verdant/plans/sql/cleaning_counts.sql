SELECT poll_id, count(*) AS responses,
       count(*) FILTER (WHERE is_payload) AS payloads,
       count(*) FILTER (WHERE is_payload AND NOT has_keys) AS skipped,
       count(*) FILTER (WHERE has_keys) AS cleaned,
       count(*) FILTER (WHERE has_keys AND (soil_moisture IS NULL OR soil_temperature IS NULL)) AS dropped,
       count(*) FILTER (WHERE has_keys AND soil_moisture IS NOT NULL AND soil_temperature IS NOT NULL) AS kept
FROM @_flat_responses f GROUP BY poll_id
