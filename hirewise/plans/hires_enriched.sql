-- Every hire with its department name and job title.
SELECT h.id, h.name, h.datetime, h.department_id, d.department, h.job_id, j.job
FROM hired_employees h LEFT JOIN departments d ON h.department_id = d.id LEFT JOIN jobs j ON h.job_id = j.id
