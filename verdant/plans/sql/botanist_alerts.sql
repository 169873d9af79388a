SELECT botanist_name, count(*) FILTER (WHERE list_name = 'dry') AS dry_plants,
       count(*) FILTER (WHERE list_name = 'overdue') AS overdue_plants
FROM (SELECT 'dry' AS list_name, botanist_name FROM @dry_plants d
      UNION ALL SELECT 'overdue', botanist_name FROM @overdue_plants o) a
WHERE botanist_name IS NOT NULL GROUP BY botanist_name
