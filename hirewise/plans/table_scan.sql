-- Full scan of the hire store.
SELECT id, name, datetime, department_id, job_id FROM hired_employees
