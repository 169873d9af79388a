WITH c AS (SELECT DISTINCT botanist_name, botanist_email, botanist_phone FROM @clean_readings r
           WHERE NOT (botanist_name IS NULL AND botanist_email IS NULL AND botanist_phone IS NULL))
SELECT c.botanist_name, c.botanist_email, c.botanist_phone,
       (SELECT min(b.id) FROM botanist b
        WHERE b.botanist_name IS NOT DISTINCT FROM c.botanist_name
          AND b.botanist_email IS NOT DISTINCT FROM c.botanist_email
          AND b.botanist_phone IS NOT DISTINCT FROM c.botanist_phone) AS botanist_id
FROM c
