SELECT endpoint_id, count(*) AS polls,
       count(*) FILTER (WHERE NOT is_miss) AS successes,
       count(*) FILTER (WHERE error = '404 Not Found') AS not_found,
       count(*) FILTER (WHERE error = 'Request Exception') AS failures,
       (count(*) FILTER (WHERE NOT is_miss)) / count(*) AS success_rate,
       max(fetched_at) FILTER (WHERE NOT is_miss) AS last_success_at
FROM (SELECT *, error IS NOT NULL OR error_key AS is_miss
      FROM (SELECT *, CASE WHEN is_payload THEN NULL
                           WHEN status IS NULL OR status = 200 THEN 'Request Exception'
                           ELSE '404 Not Found' END AS error
            FROM @_flat_responses f) c) m
GROUP BY endpoint_id
