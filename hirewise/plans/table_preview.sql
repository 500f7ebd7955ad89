-- The five hires with the smallest ids.
SELECT id, name, datetime, department_id, job_id FROM hired_employees ORDER BY id LIMIT 5
