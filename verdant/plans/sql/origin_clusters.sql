WITH RECURSIVE o AS (
  SELECT id, radians(latitude) AS phi, radians(longitude) AS lam
  FROM origin WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
links AS (
  SELECT x.id AS a, y.id AS b FROM o x JOIN o y
    ON x.id <> y.id
   AND 2 * 6371 * asin(sqrt(pow(sin((y.phi - x.phi) / 2), 2)
                            + cos(x.phi) * cos(y.phi) * pow(sin((y.lam - x.lam) / 2), 2))) <= 1
),
reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
clusters AS (SELECT a AS origin_id, least(a, min(b)) AS cluster_id FROM reach GROUP BY a)
SELECT origin_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM clusters
