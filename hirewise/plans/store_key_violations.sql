-- NULL or repeated keys in the store tables.
SELECT 'departments' AS table_name, id, CAST(count(*) AS BIGINT) AS copies FROM departments GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'jobs', id, count(*) FROM jobs GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'hired_employees', id, count(*) FROM hired_employees GROUP BY id HAVING id IS NULL OR count(*) > 1
