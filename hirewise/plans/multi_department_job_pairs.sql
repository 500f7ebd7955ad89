-- Distinct job and department pairs of jobs found in several departments.
WITH p AS (SELECT DISTINCT job_id, department_id FROM hired_employees
           WHERE job_id IS NOT NULL AND department_id IS NOT NULL)
SELECT job_id, department_id FROM p
WHERE job_id IN (SELECT job_id FROM p GROUP BY job_id HAVING count(*) > 1)
