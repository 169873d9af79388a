SELECT DISTINCT 'dry' AS list_name, botanist_name FROM @dry_plants d WHERE botanist_name IS NOT NULL
UNION
SELECT DISTINCT 'overdue' AS list_name, botanist_name FROM @overdue_plants o WHERE botanist_name IS NOT NULL
