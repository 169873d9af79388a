SELECT poll_id, endpoint_id, status, error, error IS NOT NULL OR error_key AS is_miss
FROM (SELECT *, CASE WHEN is_payload THEN NULL
                     WHEN status IS NULL OR status = 200 THEN 'Request Exception'
                     ELSE '404 Not Found' END AS error
      FROM @_flat_responses f) c
