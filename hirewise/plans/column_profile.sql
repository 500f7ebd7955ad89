-- NULL and empty-string counts for every column of the three store tables.
SELECT 'departments' AS table_name, 'id' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM departments
UNION ALL SELECT 'departments', 'department', 'string', count(*) FILTER (WHERE department IS NULL), count(*) FILTER (WHERE department = '') FROM departments
UNION ALL SELECT 'jobs', 'id', 'bigint', count(*) FILTER (WHERE id IS NULL), 0 FROM jobs
UNION ALL SELECT 'jobs', 'job', 'string', count(*) FILTER (WHERE job IS NULL), count(*) FILTER (WHERE job = '') FROM jobs
UNION ALL SELECT 'hired_employees', 'id', 'bigint', count(*) FILTER (WHERE id IS NULL), 0 FROM hired_employees
UNION ALL SELECT 'hired_employees', 'name', 'string', count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE name = '') FROM hired_employees
UNION ALL SELECT 'hired_employees', 'datetime', 'string', count(*) FILTER (WHERE datetime IS NULL), count(*) FILTER (WHERE datetime = '') FROM hired_employees
UNION ALL SELECT 'hired_employees', 'department_id', 'bigint', count(*) FILTER (WHERE department_id IS NULL), 0 FROM hired_employees
UNION ALL SELECT 'hired_employees', 'job_id', 'bigint', count(*) FILTER (WHERE job_id IS NULL), 0 FROM hired_employees
