-- Jobs whose hires fall in more than one department, over all years.
SELECT job_id, CAST(count(DISTINCT department_id) AS BIGINT) AS department_count
FROM hired_employees GROUP BY job_id HAVING count(DISTINCT department_id) > 1
