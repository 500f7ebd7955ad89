-- Hires whose department or job id matches no row.
SELECT id, department_id, job_id,
       department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments) AS orphan_department,
       job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs) AS orphan_job
FROM hired_employees
WHERE (department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM departments))
   OR (job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs))
