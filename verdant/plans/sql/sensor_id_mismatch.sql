SELECT poll_id, endpoint_id, plant_id AS payload_plant_id
FROM @_flat_responses f
WHERE is_payload AND plant_id IS NOT NULL AND plant_id <> endpoint_id
