-- Hires with empty strings turned into NULL.
SELECT id, nullif(name, '') AS name, nullif(datetime, '') AS datetime, department_id, job_id FROM hired_employees
