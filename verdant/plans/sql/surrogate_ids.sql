SELECT poll_id, endpoint_id,
       (SELECT coalesce(max(id), 0) FROM reading) + row_number() OVER (ORDER BY poll_id, endpoint_id) AS new_id
FROM @clean_readings r
