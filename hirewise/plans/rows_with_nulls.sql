-- Hires with a NULL in any column.
SELECT * FROM hired_employees
WHERE name IS NULL OR datetime IS NULL OR department_id IS NULL OR job_id IS NULL OR id IS NULL
