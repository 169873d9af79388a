SELECT poll_id, endpoint_id, stop_endpoint_id FROM (
  SELECT *, min(CASE WHEN run >= 5 THEN endpoint_id END) OVER (PARTITION BY poll_id) AS stop_endpoint_id
  FROM (SELECT *, sum(CAST(is_miss AS INTEGER)) OVER (PARTITION BY poll_id ORDER BY endpoint_id
                   ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS run
        FROM @response_classify c) w
) s
WHERE NOT is_miss AND (stop_endpoint_id IS NULL OR endpoint_id < stop_endpoint_id)
