WITH RECURSIVE b AS (
  SELECT id,
         nullif(lower(trim(botanist_email)), '') AS e,
         nullif(lower(trim(botanist_name)), '') AS n,
         nullif(regexp_replace(coalesce(botanist_phone, ''), '[^0-9]', '', 'g'), '') AS p
  FROM botanist
),
links AS (
  SELECT x.id AS a, y.id AS b FROM b x JOIN b y
    ON x.e = y.e OR (x.n = y.n AND x.p = y.p)
  UNION SELECT id, id FROM b
),
reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
groups AS (SELECT a AS id, min(b) AS group_id FROM reach GROUP BY a)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM groups
