SELECT id, coalesce(name, '') AS name, coalesce(datetime, '') AS datetime, department_id, job_id
FROM hired_employees
